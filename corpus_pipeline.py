"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before kept, and is written as Parquet before
the next one reads it, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import packed, read_table, stored
from spendlens.llm.decontamination import decontaminate
from spendlens.llm.hilbert_shards import hilbert_shards, in_curve_order
from spendlens.llm.language_id import identify_languages
from spendlens.llm.near_duplicates import drop_near_duplicates
from spendlens.llm.source_mix import mix_sources


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let Spark hand 1,000 whole texts at a time to Python, not 10,000, unless the session has its own number.

    A task holds such a batch several times over. Spark bounds a batch by bytes too (``maxBytesPerBatch``, 64 MB),
    which covers very long texts.
    """
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, "1000")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in German, English, Spanish or French; texts without letters go."""
    hand_over_few_texts(spark)
    rows = packed(docs).select("doc", *[F.col("doc")[c].alias(c) for c in ("text", "lang", "source")])
    return identify_languages(rows).where("accepted").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    hand_over_few_texts(spark)
    return drop_near_duplicates(docs, words=5, percent=80)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that give no item of the ``benchmark`` table away."""
    hand_over_few_texts(spark)
    return decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned out until the sources have their target weights."""
    return mix_sources(docs)


def shard_along_metadata(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their ``shard`` and ``slot``, in the order they are to be stored in."""
    return in_curve_order(hilbert_shards(docs, shards=40))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_clean_of_benchmark),
    ("source_mix", mix_to_weights),
    ("shards", shard_along_metadata),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages. The session's settings are left as they were."""
    docs = read_table(spark, tables_dir, "documents")
    own_rows = spark.conf.get(BATCH_ROWS, None)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, tables_dir), name)
    finally:
        if own_rows is None:
            spark.conf.unset(BATCH_ROWS)
    return docs
