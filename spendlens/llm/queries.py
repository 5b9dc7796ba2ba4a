"""Corpus queries: each applies one operator to its whole table, as a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import read_table
from spendlens.llm.decontamination import with_leaks
from spendlens.llm.hilbert_shards import hilbert_shards
from spendlens.llm.language_id import identify_languages
from spendlens.llm.lexical_search import rank_documents
from spendlens.llm.line_dedup import drop_repeated_lines
from spendlens.llm.merkle import merkle_manifest, record_digest
from spendlens.llm.near_duplicates import duplicate_groups
from spendlens.llm.personal_data import KINDS, find_personal_data
from spendlens.llm.quality_outliers import MEASURES, judge_documents
from spendlens.llm.repeated_passages import remove_repeated_passages
from spendlens.llm.source_mix import copies_per_document
from spendlens.llm.url_filter import UrlRule, host_of, judge_urls
from spendlens.llm.vector_search import nearest_neighbours

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its text, declared language and source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return identify_languages(docs).select("doc_id", "language", "confidence", "accepted", "lang", "source")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, ``<html lang>``, country suffix and host."""
    markup = r"(?is)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)"
    text = F.regexp_replace("html", r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>", " ")
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", "url", host_of(F.col("url")).alias("host"), F.regexp_extract("html", markup, 1).alias("declared"), text.alias("text")
    )
    return identify_languages(pages, declared="declared", host="host").drop("text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts along a Hilbert curve of language, source and length."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0).cast("long")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "lang",
        "source",
        "n_chars",
    )
    return hilbert_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "n_chars"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return copies_per_document(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "doc.source", "copies"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by rule where one fits, else by a model of the ruled ones."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that gives a benchmark item away, with the item, the score and the words it spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as line counts and a digest of what is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours by inner product of every twentieth vector, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 85 % of three-word shingles shared, directly or through others."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    groups = duplicate_groups(docs, words=3, percent=85)
    return groups.select(F.col("key").alias("doc_id"), "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that stand earlier in the corpus, as counts and a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = rank_documents(read_table(spark, tables_dir, "benchmark"), docs)
    return found.select("item_id", "hit.rank", F.col("hit.key").alias("doc_id"), "hit.score")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle root of all documents with a proof for each, checked against rows whose length was altered.

    One more is added to ``n_chars`` where 7 divides the key's checksum; the root must then differ.
    """
    docs = read_table(spark, tables_dir, "documents")
    altered = F.when(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf, changed = (record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), chars, F.col("text")) for chars in (F.col("n_chars"), altered))
    manifest = merkle_manifest(docs, leaf, changed)
    return manifest.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are long and varied enough, and usual for their language and source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_documents(docs).select("doc_id", *MEASURES, "base_failed", "kept", "distance", "lang", "source")
