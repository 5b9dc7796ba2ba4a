"""Sharding and mixing: laws that hold for all rows, odd ones included."""

from __future__ import annotations

import glob
import itertools
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens.llm.hilbert_shards import hilbert_index, hilbert_shards, in_curve_order, text_cuts, write_shards
from spendlens.llm.source_mix import copies_per_document, mix_sources
from tests.llm.samples import ODD_TEXTS, documents


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2)])
def test_curve_visits_every_cell_by_single_steps(spark, dimensions, bits):
    cells = [(list(c),) for c in itertools.product(range(1 << bits), repeat=dimensions)]
    path = spark.createDataFrame(cells, "cell array<int>").withColumn("at", hilbert_index("cell", dimensions, bits)).orderBy("at").collect()
    assert [r.at for r in path] == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x.cell, y.cell)) == 1 for x, y in zip(path, path[1:]))


def test_shards_hold_equal_counts_and_gapless_slots(spark, scratch):
    docs = documents(spark, ODD_TEXTS * 3, source=[None, "a.example", "b.example"] * 9)
    sharded = hilbert_shards(docs, shards=4)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    slots = defaultdict(list)
    for r in sharded.collect():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [6, 7, 7, 7]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    write_shards(sharded, scratch)
    assert spark.read.parquet(scratch).count() == 27


def test_shards_span_few_values_of_each_column(spark):
    docs = documents(spark, ["x" * (i % 64) for i in range(512)], source=[f"s{i // 64}" for i in range(512)], lang=["en"] * 512)
    seen = defaultdict(set)
    for r in hilbert_shards(docs, shards=16).collect():
        seen[r.shard].add(r.source)
    assert sum(map(len, seen.values())) / 16 <= 4


def test_odd_values_leave_a_text_column_its_ranges(spark):
    sources = [f"https://www.example.com/{i % 8}" for i in range(512)]
    docs = documents(spark, ["x" * (i // 8) for i in range(512)], source=sources)
    odd = documents(spark, ["y"] * 4, source=["", None, "\U0010ffff", "a"]).withColumn("doc_id", F.col("doc_id") + 1000)
    seen = defaultdict(set)
    for r in hilbert_shards(docs.union(odd), dimensions=("source", "n_chars"), shards=16).collect():
        seen[r.shard].add(r.source)
    assert sum(map(len, seen.values())) / 16 <= 4


def test_every_row_counts_where_text_columns_are_cut(spark):
    # Half of the second column's rows share one value, and a fifth have none.
    often = F.when(F.col("id") % 10 < 5, "m").when(F.col("id") % 10 < 8, F.format_string("n%05d", "id"))
    rows = spark.range(40_000).select(F.format_string("%05d", "id").alias("a"), often.alias("b"))
    assert text_cuts(rows, [F.col("a"), F.col("b"), F.lit(None).cast("string")], 4) == [["10000", "20000", "30000"], ["m", "m", "n13336"], []]


def test_readers_skip_most_files(spark, scratch):
    n = 4000
    docs = documents(spark, ["x" * (i % 50) for i in range(n)], source=[f"s{i * 7919 % 16:02}" for i in range(n)], lang=[("de", "en", "es", "fr")[i * 104729 % 4] for i in range(n)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        in_curve_order(hilbert_shards(docs, shards=8)).write.parquet(scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/*.parquet")]
    files = [f for f in files if f.num_rows]
    assert len(files) > 40

    def may_hold(column: str, value: str) -> int:
        """Files whose statistics don't rule the value out."""
        at = files[0].schema.to_arrow_schema().names.index(column)
        return sum(s.min <= value <= s.max for s in (f.row_group(0).column(at).statistics for f in files))

    assert may_hold("source", "s05") < len(files) / 3 and may_hold("lang", "en") < len(files) / 2


def test_mix_meets_targets_and_reruns_agree(spark):
    texts = ["one two three"] * 600 + ["four five"] * 300 + [None, ""]
    docs = documents(spark, texts, source=["a"] * 600 + ["b"] * 300 + [None, None])
    rows = copies_per_document(docs).collect()
    assert rows == copies_per_document(docs).collect()
    target, taken = {}, Counter()
    for r in rows:
        target[r.doc.source] = r.target
        taken[r.doc.source] += r.copies * r["size"]
        assert r.copies <= 3
    # 2400 words by weights 5 and 2; the third source has no words, and its share goes to the others.
    assert target["a"] == pytest.approx(2400 * 5 / 7) and target["b"] == pytest.approx(2400 * 2 / 7) and target[None] == 0
    assert taken["a"] == pytest.approx(target["a"], rel=0.1) and taken["b"] == pytest.approx(target["b"], rel=0.15)
    assert mix_sources(docs).count() == sum(r.copies for r in rows)


def test_few_uneven_documents_come_near_their_target(spark):
    texts = ["w " * (1 + i**3 // 40) for i in range(40)] * 3
    sources = ["a"] * 40 + ["b"] * 40 + ["c"] * 40
    taken, target = Counter(), {}
    for r in copies_per_document(documents(spark, texts, source=sources)).collect():
        taken[r.doc.source] += r.copies * r["size"]
        target[r.doc.source] = r.target
    largest = 1 + 39**3 // 40
    assert all(abs(taken[s] - target[s]) <= largest / 2 for s in "abc")


def test_targets_stop_at_the_ceiling(spark):
    docs = documents(spark, ["w"] * 10 + ["w " * 90], source=["a"] * 10 + ["b"])
    rows = {r.doc.source: r for r in copies_per_document(docs).collect()}
    assert rows["a"].target == 30 and rows["a"].copies == 3 and rows["b"].target == pytest.approx(70)


def test_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS).where("false")
    assert hilbert_shards(docs).count() == 0 and mix_sources(docs).count() == 0
