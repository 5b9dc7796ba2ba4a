"""SQL ``RANK()`` over a large number of rows without a single-task window.

A window ordered over the whole table (or over one platform) sorts every
row in one task. ``rank_by`` gives the same result with work spread over the
cluster:

1. Rows are collapsed to one row per distinct value with its count, so ties
   and very common values (a third of all rows sharing one value) become a
   single row before anything is sorted.
2. Approximate quantiles of the distinct values cut each partition into
   ``buckets`` ranges; a value's bucket is the number of cut points below it,
   so equal values always share a bucket.
3. Counts per bucket (at most ``buckets`` rows per partition) give each
   bucket the number of rows before it; a window inside each bucket gives the
   rows before each value within the bucket.
4. The rank of a value is 1 + the rows before it. NULL values rank after all
   others and share 1 + the number of non-NULL rows.

The result is exact: the quantiles only decide how work is split. The
partition columns should have few distinct values (platforms, say), because
the cut points of every partition are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.sources.tables import materialize as checkpointed

DEFAULT_BUCKETS = 512


def rank_by(
    df: DataFrame,
    value: str | Column,
    partition_by: Sequence[str] = (),
    descending: bool = False,
    name: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
    materialize: bool = True,
) -> DataFrame:
    """Add ``name``: 1 + the number of rows of the same partition with a strictly better value.

    Better means lower, or higher when ``descending``. NULL values come after
    all others and share one rank. Ties share a rank. With ``materialize``
    the input is checkpointed once (eagerly) into the session's shared
    checkpoint folder, so the several steps that read it do not each
    recompute it from its sources.
    """
    group = [*partition_by, "_g"]
    key = F.col(value) if isinstance(value, str) else value
    key = key.cast("double")
    keyed = df.withColumn("_g", F.lit(0)).withColumn("_rk", -key if descending else key)
    if materialize:
        # Every step below reads the input again; compute it once into the shared checkpoint folder.
        keyed = checkpointed(keyed)

    values = (
        keyed.where(F.col("_rk").isNotNull())
        .groupBy(*group, "_rk")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = values.groupBy(*group).agg(
            F.percentile_approx("_rk", probs, 20 * buckets).alias("_cuts")
        )
        bucketed = values.join(F.broadcast(cuts), group).select(
            *group,
            "_rk",
            "_n",
            F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("_rk"))).alias("_bucket"),
        )
    else:
        bucketed = values.withColumn("_bucket", F.lit(0))

    per_bucket = bucketed.groupBy(*group, "_bucket").agg(F.sum("_n").alias("_bn"))
    earlier_buckets = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *group, "_bucket", F.coalesce(F.sum("_bn").over(earlier_buckets), F.lit(0)).alias("_offset")
    )
    totals = per_bucket.groupBy(*group).agg(F.sum("_bn").alias("_total"))

    earlier_values = Window.partitionBy(*group, "_bucket").orderBy("_rk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked_values = bucketed.withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier_values), F.lit(0))
    ).join(F.broadcast(offsets), [*group, "_bucket"]).select(
        *group, "_rk", (F.col("_offset") + F.col("_before") + F.lit(1)).alias("_value_rank")
    )

    out = keyed.join(ranked_values, [*group, "_rk"], "left").join(F.broadcast(totals), group, "left")
    rank = F.when(F.col("_rk").isNull(), F.coalesce(F.col("_total"), F.lit(0)) + F.lit(1)).otherwise(
        F.col("_value_rank")
    )
    return out.withColumn(name, rank.cast("long")).drop("_g", "_rk", "_value_rank", "_total")
