"""Daily sums behind the dashboard's blended figures, kept in a stored table and redone only where days changed.

Each stored day carries a fingerprint of the feed rows and lookup entries that it was made of. A run takes
the fingerprints of the current tables, compares, and sums and writes only the days that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions import sqltext as sql
from spendlens.operators.measures import presummed, tagged_sums
from spendlens.operators.unify import unified_rows
from spendlens.sources.schemas import DAILY_SUMS_SCHEMA as SCHEMA
from spendlens.sources.schemas import TAG_COLUMNS
from spendlens.sources.tables import AdTables, load_tables
from spendlens.sources.versions import NO_VALUE, read_version, write_version

KEYS = ["date", "platform", "campaign_name", *TAG_COLUMNS]
#: The stored sums with the partial sums of the fact that they are made of.
SUMS = {
    "rows": "_rows",
    "total_cost": "_cost",
    "impressions": "_impressions",
    "clicks": "_clicks",
    "conversions": "_conversions",
    "social_actions": "_interactions",
    "social_impressions": "_engaged_impressions",
}
SUMMED = ["cost", "impressions", "clicks", "conversions", "likes", "shares", "comments"]

def hash_sum(*columns: str) -> Column:
    """Sum of the rows' hashes: the same in whatever order, another if a row is added, altered or gone."""
    # A hash passes over NULLs, so it is also told where they are.
    return F.sum(F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())]).cast("decimal(20,0)"))


def day_fingerprints(rows: DataFrame, objectives: DataFrame) -> DataFrame:
    """``date`` and ``fingerprint`` of all that the day's sums depend on: the summed columns and the names' entries."""
    names = rows.groupBy("date", "platform", "campaign_name").agg(hash_sum(*SUMMED).alias("fed"))
    entries = objectives.groupBy("campaign_name").agg(hash_sum(*TAG_COLUMNS).alias("entered"))
    told = names.join(entries, "campaign_name", "left").groupBy("date")
    return told.agg(hash_sum("platform", "campaign_name", "fed", "entered").cast("string").alias("fingerprint"))


def refresh_daily_sums(spark: SparkSession, tables: AdTables | str, target: str) -> DataFrame:
    """Bring the sums stored at ``target`` up to date with the current tables, and read them back.

    One row per date, platform, campaign name and tags. Days whose feed rows or lookup entries changed
    since the last run are summed again, days without feed rows leave the table, all others stay as stored.
    A run that fails leaves the earlier sums, and one without changes writes nothing.
    """
    inputs = load_tables(spark, tables) if isinstance(tables, str) else tables
    rows = unified_rows(inputs)
    stored = read_version(spark, target, SCHEMA)
    now = day_fingerprints(rows, inputs.objectives).withColumnRenamed("date", "day")
    before = stored.select("date", F.col("fingerprint").alias("stored")).distinct()
    compared = before.join(now, F.col("date").eqNullSafe(F.col("day")) & F.col("fingerprint").isNotNull(), "full")
    changed = compared.where(~F.col("fingerprint").eqNullSafe(F.col("stored"))).select(F.coalesce("day", "date").alias("day"), "fingerprint").collect()
    if changed:
        days = {r.day for r in changed}
        fresh = rows.where(F.col("date").isin(*[d for d in days if d]) | (F.col("date").isNull() if None in days else F.lit(False)))
        sums = tagged_sums(fresh, inputs.objectives, ["date", "platform"]).groupBy(*KEYS).agg(*map(presummed, SUMS.values()))
        marks = spark.createDataFrame([(r.day, r.fingerprint) for r in changed], "day date, fingerprint string")
        marked = sums.join(marks, F.col("date").eqNullSafe(F.col("day")))
        folders = {str(d) if d else NO_VALUE for d in days}
        columns = [F.col(SUMS.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in SCHEMA.fields]
        write_version(marked.select(*columns), target, "date", keep=lambda day: day not in folders)
    return read_version(spark, target, SCHEMA).drop("fingerprint")


_SOCIAL = "FILTER (WHERE likes IS NOT NULL AND shares IS NOT NULL AND comments IS NOT NULL)"
DAILY_SUMS_SQL = f"""
SELECT {", ".join(KEYS)}, COUNT(*) AS rows, CAST({sql.money("cost")} AS DOUBLE) AS total_cost,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(conversions) AS BIGINT) AS conversions,
       CAST(SUM(likes + shares + comments) AS BIGINT) AS social_actions, CAST(SUM(impressions) {_SOCIAL} AS BIGINT) AS social_impressions
FROM unified_ads GROUP BY ALL
"""
