"""Shards along a Hilbert curve through a corpus's metadata.

Each metadata column is cut into equally filled ranges, a document's ranges are a
cell of a grid, and the cells are ordered along a Hilbert curve. Equal runs of that
order are the shards. Neighbours on the curve are neighbours in every column, so a
shard spans few values of each, and readers can skip files by their column statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.common import packed, replaced, stored

#: Each cell's documents are split by hash into this many parts, so no task has to order a large cell alone.
PARTS = 1024


def hilbert_index(cell: str, dimensions: int, bits: int) -> Column:
    """Position on the Hilbert curve of an array column of ``dimensions`` coordinates of ``bits`` bits.

    Undoes the curve's rotations from the highest bit down, Gray-codes the result and
    interleaves its bits (J. Skilling, Programming the Hilbert curve, 2004).
    """
    tops = [1 << b for b in range(bits - 1, 0, -1)]
    steps = ", ".join(f"struct({q} AS q, {i} AS i)" for q in tops for i in range(dimensions))
    turned = f"""aggregate(array({steps}), {cell}, (x, s) -> transform(x, (v, k) -> CASE
        WHEN (x[s.i] & s.q) != 0 THEN IF(k = 0, v ^ (s.q - 1), v)
        WHEN k = 0 OR k = s.i THEN v ^ ((x[0] ^ x[s.i]) & (s.q - 1))
        ELSE v END))"""
    summed = f"""aggregate({turned}, CAST(array() AS array<int>), (done, v) ->
        done || array(IF(size(done) = 0, v, v ^ element_at(done, -1))))"""
    flips = ", ".join(map(str, tops))
    coded = f"""transform(array({summed}), y -> transform(y, v -> v ^ aggregate(array({flips}), 0, (t, q) ->
        IF((y[{dimensions - 1}] & q) != 0, t ^ (q - 1), t))))[0]"""
    places = ", ".join(f"struct({b} AS b, {i} AS i)" for b in range(bits - 1, -1, -1) for i in range(dimensions))
    return F.expr(
        f"""transform(array({coded}), z -> aggregate(array({places}), 0L, (h, p) ->
        h * 2 + getbit(z[p.i], p.b)))[0]"""
    )


def _comparable(column: Column, kind: str) -> Column:
    """A metadata column as text or as a number in the same order."""
    if kind == "string":
        return column
    return F.unix_date(column).cast("double") if kind == "date" else F.nanvl(column.cast("double"), F.lit(None))


def text_cuts(rows: DataFrame, texts: Sequence[Column], ranges: int) -> list[list[str]]:
    """Values that cut each text column into ``ranges`` equally filled ranges, nulls aside.

    Every row counts. Equal values are counted together, so a frequent one is a single row, and the distinct ones are
    dealt into tasks by ranges. Only the cuts themselves reach the driver.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("of"), t.alias("value")) for i, t in enumerate(texts)]))
    counts = rows.select(values.alias("v")).select("v.*").where("value IS NOT NULL").groupBy("of", "value").agg(F.count("*").alias("n"))
    dealt = stored(counts.repartitionByRange("of", "value").withColumn("task", F.spark_partition_id()), "hilbert-values")
    tasks = (
        dealt.groupBy("of", "task")
        .agg(F.sum("n").alias("in_task"))
        .withColumn("tasks_before", F.sum("in_task").over(Window.partitionBy("of").orderBy("task")) - F.col("in_task"))
        .withColumn("total", F.sum("in_task").over(Window.partitionBy("of")))
    )
    up_to = F.col("tasks_before") + F.sum("n").over(Window.partitionBy("of", "task").orderBy("value"))
    steps = F.expr(f"filter(sequence(1, {ranges - 1}), s -> total * s DIV {ranges} >= up_to - n AND total * s DIV {ranges} < up_to)")
    cuts = dealt.join(F.broadcast(tasks), ["of", "task"]).withColumn("up_to", up_to).select("of", "value", F.explode(steps).alias("step"))
    found = sorted(cuts.collect(), key=lambda c: c.step)
    return [[c.value for c in found if c.of == i] for i in range(len(texts))]


def _range_of(value: Column, cuts: Sequence[float | str] | None) -> Column:
    """How many of the cuts lie at or below a value; 0 for null. A frequent value is several cuts, so few values spread as far as many."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= value)) if cuts else F.lit(0)


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    shards: int = 40,
    bits: int = 5,
    key: str = "doc_id",
) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` runs of the Hilbert order of its metadata.

    Returns the columns of ``docs`` with ``shard`` (from 0) and ``slot`` (the row's place in its
    shard, gapless from 0) behind them; input columns of these names are replaced. Shards differ
    by one row at most. A null value counts as lowest in its column. Within a cell, rows are
    ordered by a hash of their key; rows with equal keys share it and may swap places.
    ``dimensions`` are text, numbers, dates or timestamps. An empty table stays empty.
    """
    rows = packed(docs).withColumn("hash", F.xxhash64(F.col("doc")[key]))
    kinds = [docs.schema[d].dataType.typeName() for d in dimensions]
    values = [_comparable(F.col("doc")[d], kind) for d, kind in zip(dimensions, kinds)]
    texts = [v for v, kind in zip(values, kinds) if kind == "string"]
    numbers = [v for v, kind in zip(values, kinds) if kind != "string"]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    of_texts = iter(text_cuts(rows, texts, 1 << bits) if texts else [])
    of_numbers = iter(rows.agg(*[F.percentile_approx(n, steps, 10_000) for n in numbers]).first() if numbers else [])
    ranges = [_range_of(v, next(of_texts if kind == "string" else of_numbers)) for v, kind in zip(values, kinds)]
    rows = rows.select("doc", F.array(*ranges).alias("cell"), "hash").withColumn("part", F.pmod("hash", F.lit(PARTS)))

    along = Window.orderBy("curve")
    parts = (
        rows.groupBy("cell", "part")
        .agg(F.count("*").alias("n"))
        .withColumn("curve", hilbert_index("cell", len(dimensions), bits))
        .withColumn("before", F.sum("n").over(Window.partitionBy("curve").orderBy("part")) - F.col("n"))
    )
    parts = stored(parts, "hilbert-parts")
    cells = (
        parts.groupBy("curve")
        .agg(F.sum("n").alias("in_cell"))
        .withColumn("cells_before", F.sum("in_cell").over(along) - F.col("in_cell"))
        .withColumn("total", F.sum("in_cell").over(Window.partitionBy()))
    )
    starts = parts.join(cells, "curve").select("cell", "part", (F.col("cells_before") + F.col("before")).alias("start"), "total")
    in_part = Window.partitionBy("cell", "part").orderBy("hash", F.col("doc")[key])
    placed = (
        rows.join(starts, ["cell", "part"])
        .withColumn("rank", F.col("start") + F.row_number().over(in_part) - 1)
        .withColumn("shard", F.expr(f"CAST(rank * {shards} DIV total AS int)"))
        .withColumn("slot", F.expr(f"rank - (shard * total + {shards - 1}) DIV {shards}"))
    )
    return replaced(placed, ["shard", "slot"])


def in_curve_order(sharded: DataFrame) -> DataFrame:
    """The rows dealt into tasks by ranges of ``shard`` and ``slot`` and sorted by them.

    Written like this, each file holds one stretch of the curve, so its column statistics let readers skip it. Spark
    sizes the stretches (``spark.sql.shuffle.partitions``, and less where they are small), so large shards have many files.
    """
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard to ``path``, with its files in slot order; refuses a path that exists."""
    in_curve_order(sharded).write.partitionBy("shard").parquet(path)
