"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations make all coordinates of a signature: the first shuffles the shingles, the
second, shifted by one more place for each coordinate, ranks them (X. Li and P. Li,
C-MinHash, 2022). Bands of coordinates are buckets. Documents with equal sets are one
node from the start. In each bucket nodes are first compared with its smallest node; only
where a bucket then still holds several components are its other pairs compared, in blocks.
All links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.common import mix64, packed, stored, text_blocks
from spendlens.llm.components import connected_components
from spendlens.llm.shingles import shingle_sets

#: At 80 % similarity, two texts share none of these bands once in 300,000 times.
BANDS, ROWS = 32, 5
#: Nodes of a bucket that are compared in one task.
BLOCK = 512


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures of non-empty sets, one row each.

    Both permutations act on all 32-bit numbers: the first is the shingles' own mixing, the
    second multiplies and folds, which is reversible, after a shift by the coordinate's number.
    """
    shuffled = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32) * np.uint32(0x9E3779B1)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((coordinates, len(sets)), np.uint32)
    for k in range(coordinates):
        ranked = (shuffled + np.uint32(k)) * np.uint32(0x85EBCA6B)
        ranked ^= ranked >> np.uint32(15)
        ranked *= np.uint32(0xC2B2AE35)
        ranked ^= ranked >> np.uint32(13)
        ranked *= np.uint32(0x27D4EB2F)
        found[k] = np.minimum.reduceat(ranked, starts)
    return found.T


def band_hashes(found: np.ndarray) -> np.ndarray:
    """One 64-bit bucket for each text and band."""
    parts = found.reshape(len(found), BANDS, ROWS).astype(np.uint64)
    code = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        code = mix64(code) + parts[:, :, k]
    return mix64(code).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest and buckets of every row's set of shingles; ``docs`` has ``key``, ``id`` and ``text``."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, run in text_blocks(batch["text"]):
                sets = shingle_sets(run, words)
                rows = batch.iloc[first : first + len(run)][["key", "id"]].copy()
                rows["n_shingles"] = [len(s) for s in sets]
                rows["node"] = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                full = np.flatnonzero(rows["n_shingles"])
                buckets = np.empty(len(sets), object)
                if len(full):
                    for at, codes in zip(full, band_hashes(signatures([sets[i] for i in full], BANDS * ROWS))):
                        buckets[at] = codes
                rows["buckets"] = buckets
                yield rows

    key = docs.schema["key"].dataType.simpleString()
    return docs.mapInPandas(sketch, f"key {key}, id binary, n_shingles long, node binary, buckets array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose full sets are similar."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        answers = []
        for first, run in text_blocks(left):
            for a, (_, other) in zip(shingle_sets(run, words), text_blocks(right[first : first + len(run)], 0)):
                answers.append(similar(a, shingle_sets(other, words)[0], percent))
        return pd.Series(answers, dtype=bool)

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.where(alike("text_a", "text_b")).select("a", "b")


def _links_within(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different components of each group of at most two blocks of nodes.

    A node's shared shingles with all nodes before it are counted in one sweep over their sets.
    Only links that join two components are returned.
    """

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        sets = [s for _, run in text_blocks(group["text"]) for s in shingle_sets(run, words)]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        distinct, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        component = group["root"].to_list()
        nodes, found = group["node"].to_list(), []
        for i in range(1, len(nodes)):
            own = np.zeros(len(distinct), np.int32)
            own[shingles[starts[i] : starts[i] + sizes[i]]] = 1
            shared = np.add.reduceat(own[shingles[: starts[i]]], starts[:i])
            for j in np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[:i] - shared)).tolist():
                if component[i] != component[j]:
                    found.append((nodes[i], nodes[j]))
                    old, new = component[i], component[j]
                    component = [new if c == old else c for c in component]
        return pd.DataFrame(found, columns=["a", "b"])

    return groups.join(texts, "node").groupBy("members").applyInPandas(search, "a binary, b binary")


def duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group the rows of ``docs`` whose sets of ``words``-word shingles are similar, directly or through others.

    Returns one row per row of ``docs``: ``key``, ``id`` (a digest of key and text), ``n_shingles``,
    ``component_id`` (the smallest key of its group) and ``kept`` (whether its own key is that). Rows are
    similar if they share at least ``percent`` of the union of their sets. A text with fewer words has its
    whole sequence as one shingle. Null texts and texts without words are alone; a null key is never the
    smallest where there is another.
    """
    rows = packed(docs).select(F.col("doc")[key].alias("key"), row_id(key, text).alias("id"), F.col("doc")[text].alias("text"))
    sketches = stored(_sketches(rows, words), "sketches")
    nodes = sketches.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("least"), F.min("id").alias("id"), F.min("buckets").alias("buckets"))
    places = stored(nodes.select("node", "id", F.explode("buckets").alias("bucket")), "buckets")
    shared = places.groupBy("bucket").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    places = stored(places.join(shared, "bucket"), "shared-buckets")
    wanted = places.groupBy("id").agg(F.min("node").alias("node"))
    texts = stored(rows.drop("key").join(wanted, "id").dropDuplicates(["id"]).select("node", "text"), "compared-texts")

    first = places.where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    links = stored(_confirmed(first, texts, words, percent), "first-links")
    joined = places.join(connected_components(links), "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    open_buckets = (
        joined.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
        .where("low <> high")
        .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (
        joined.join(open_buckets, "bucket")
        .select("bucket", "node", "root", "blocks", block.alias("own"), other.alias("other"))
        .where("own <> other OR blocks = 1")
        .groupBy("bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
        .agg(F.sort_array(F.collect_set(F.struct("node", "root"))).alias("members"))
        .select("members")
        .distinct()
    )
    groups = blocks.select(F.sha2(F.to_json("members"), 256).alias("members"), F.explode("members").alias("m")).select("members", "m.*")
    more = _links_within(groups, texts, words, percent)
    roots = connected_components(links.union(more))

    named = nodes.select("node", "least").join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    answer = stored(named.join(smallest, "root").select("node", "component_id"), "components")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    return (
        sketches.drop("buckets")
        .join(answer, "node", "left")
        .select("key", "id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))
    )


def row_id(*columns: str):
    """A digest that tells rows apart by some of their columns."""
    halves = [F.hex(F.xxhash64(F.lit(seed), *[F.col("doc")[c] for c in columns])) for seed in (1, 2)]
    return F.unhex(F.concat(*[F.lpad(h, 16, "0") for h in halves]))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the row with the smallest key stays.

    Rows without words all stay. Rows that are equal in key and text count as one.
    """
    kept = duplicate_groups(docs, key=key, text=text, **options).where("kept").select("id").distinct()
    rows = packed(docs).withColumn("id", row_id(key, text))
    return rows.join(kept, "id").dropDuplicates(["id"]).select("doc.*")
