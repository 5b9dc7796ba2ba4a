"""Checks on the merge: row counts, totals, coverage, lookup fit and feed hygiene.

The validation reports read the fact; the hygiene checks read the raw feeds
or the lookup. Every check aggregates first and compares afterwards, so only
per-platform, per-campaign or per-key summaries ever meet in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import sqltext as sql
from spendlens.functions.metrics import money_sum, money_total, ratio
from spendlens.operators.measures import fact_sums, Sums
from spendlens.operators.unify import PLATFORMS
from spendlens.sources.tables import FEED_TABLES, AdTables


def rows_by_platform(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Fact rows per platform, sorted by platform; lookup fan-out shows as extra rows."""
    return fact.groupBy("platform").agg(sums("_rows").alias("rows")).orderBy("platform")


def platform_totals(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Cost, impressions, conversions and blended CPA per platform, sorted by platform."""
    return (
        fact.groupBy("platform")
        .agg(
            sums("_cost"),
            sums("_impressions").alias("total_impressions"),
            sums("_conversions").alias("total_conversions"),
        )
        .select(
            "platform",
            money_total("_cost").alias("total_cost"),
            "total_impressions",
            "total_conversions",
            ratio("_cost", "total_conversions", 1, 2).alias("blended_cpa"),
        )
        .orderBy("platform")
    )


def date_coverage(fact: DataFrame) -> DataFrame:
    """First day, last day and number of active days per platform.

    Rows are reduced to one per platform and day first, so counting the days
    needs no distinct aggregation over the whole fact.
    """
    days = fact.groupBy("platform", "date").agg(F.count(F.lit(1)).alias("_rows"))
    return days.groupBy("platform").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("active_days"),
    )


def objective_coverage(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Fact rows per campaign name and tags; untagged campaigns sort first."""
    keys = ["campaign_name", "campaign_objective", "funnel_stage"]
    return (
        fact.groupBy(*keys)
        .agg(sums("_rows").alias("rows"))
        .orderBy(F.asc_nulls_first("campaign_objective"), F.asc_nulls_first("campaign_name"))
    )


def unmapped_campaigns(rows: DataFrame, objectives: DataFrame) -> DataFrame:
    """Campaigns whose exact name has no lookup entry, NULL names included, with row counts.

    ``rows`` may be the fact or the untagged union: unmatched names are never
    fanned out. Rows are counted per campaign before the anti-join, so the
    join sees one row per campaign.
    """
    per_campaign = rows.groupBy("platform", "campaign_name").agg(F.count(F.lit(1)).alias("rows"))
    names = objectives.select("campaign_name").where(F.col("campaign_name").isNotNull()).distinct()
    return per_campaign.join(names, "campaign_name", "left_anti").select("platform", "campaign_name", "rows")


def lookup_duplicate_names(objectives: DataFrame) -> DataFrame:
    """Lookup names with several entries, and how many distinct tag pairs they carry."""
    versions = objectives.groupBy("campaign_name", "campaign_objective", "funnel_stage").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        versions.groupBy("campaign_name")
        .agg(F.sum("_n").alias("entries"), F.count(F.lit(1)).alias("tag_versions"))
        .where(F.col("entries") > 1)
    )


def _feed_keys(tables: AdTables):
    feeds = {"Facebook": tables.facebook, "Google": tables.google, "TikTok": tables.tiktok}
    for platform in PLATFORMS:
        yield platform, feeds[platform.label]


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's JSON form: equal rows, NULLs included, give equal digests.

    The JSON form names every non-NULL field, so values cannot shift between
    columns; a 256-bit digest makes a false match between two different rows
    practically impossible.
    """
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def grain_duplicates(tables: AdTables) -> DataFrame:
    """Keys (platform, date, campaign, ad group) delivered more than once per feed.

    ``exact_copies`` is true when all rows of the key are equal in every feed
    column, NULLs equal. Only the key and a digest of each row are shuffled,
    once, on the key; counting versions per key then reuses that
    partitioning.
    """
    out = None
    for platform, feed in _feed_keys(tables):
        key = ["date", "campaign_id", platform.ad_group_id]
        versions = (
            feed.select(*key, row_digest(feed.columns).alias("_row"))
            .repartition(*key)
            .groupBy(*key, "_row")
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*key)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_versions"))
            .where(F.col("rows") > 1)
            .select(
                F.lit(platform.label).alias("platform"),
                "date",
                "campaign_id",
                F.col(platform.ad_group_id).alias("ad_group_id"),
                "rows",
                (F.col("_versions") == 1).alias("exact_copies"),
            )
        )
        out = versions if out is None else out.unionByName(versions)
    return out


def campaign_name_drift(tables: AdTables) -> DataFrame:
    """Campaign ids reported under several exact names, or with NULL names."""
    out = None
    for platform, feed in _feed_keys(tables):
        names = feed.groupBy("campaign_id", "campaign_name").agg(F.count(F.lit(1)).alias("_n"))
        drift = (
            names.groupBy("campaign_id")
            .agg(
                F.count("campaign_name").alias("distinct_names"),
                F.coalesce(F.sum(F.when(F.col("campaign_name").isNull(), F.col("_n"))), F.lit(0)).alias(
                    "null_name_rows"
                ),
            )
            .where((F.col("distinct_names") > 1) | (F.col("null_name_rows") > 0))
            .select(F.lit(platform.label).alias("platform"), "campaign_id", "distinct_names", "null_name_rows")
        )
        out = drift if out is None else out.unionByName(drift)
    return out


def feed_fact_reconciliation(tables: AdTables, fact: DataFrame | None = None) -> DataFrame:
    """Rows and cost per feed against its platform's rows in the fact.

    With a stored ``fact``, its rows are counted as stored. Without one, the
    fact side follows from the feeds themselves: each feed is summed per
    campaign name, and a name's sums count once per lookup entry (once when
    it has none), which is exactly how tagging multiplies rows. Each feed is
    then read once, and only one row per campaign name meets the lookup.
    """
    entries = (
        tables.objectives.where(F.col("campaign_name").isNotNull())
        .groupBy("campaign_name")
        .agg(F.count(F.lit(1)).alias("_entries"))
    )
    out = None
    for platform, feed in _feed_keys(tables):
        cost = "spend" if "spend" in feed.columns else "cost"
        per_name = feed.groupBy("campaign_name").agg(
            F.count(F.lit(1)).alias("_rows"), money_sum(cost).alias("_cost")
        )
        if fact is None:
            times = F.coalesce(F.col("_entries"), F.lit(1))
            per_name = per_name.join(entries, "campaign_name", "left")
            fact_rows, fact_cost = F.sum(F.col("_rows") * times), F.sum(F.col("_cost") * times)
        else:
            fact_rows, fact_cost = F.lit(None).cast("long"), F.lit(None).cast("decimal(38,6)")
        sums = per_name.agg(
            F.sum("_rows").alias("feed_rows"),
            F.sum("_cost").alias("_feed_cost"),
            fact_rows.alias("fact_rows"),
            fact_cost.alias("_fact_cost"),
        ).select(F.lit(platform.label).alias("platform"), "*")
        out = sums if out is None else out.unionByName(sums)
    out = out.where(F.col("feed_rows") > 0)
    if fact is not None:
        stored = fact.groupBy("platform").agg(
            F.count(F.lit(1)).alias("_stored_rows"), money_sum("cost").alias("_stored_cost")
        )
        out = out.join(F.broadcast(stored), "platform", "left").select(
            "platform",
            "feed_rows",
            "_feed_cost",
            F.coalesce("_stored_rows", F.lit(0)).alias("fact_rows"),
            F.col("_stored_cost").alias("_fact_cost"),
        )
    return out.select(
        "platform",
        F.col("feed_rows").cast("long").alias("feed_rows"),
        F.col("fact_rows").cast("long").alias("fact_rows"),
        (F.col("fact_rows") - F.col("feed_rows")).cast("long").alias("extra_rows"),
        money_total("_feed_cost").alias("feed_cost"),
        money_total("_fact_cost").alias("fact_cost"),
    )


def approx_campaign_count(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct campaign names and ad group ids per platform."""
    return fact.groupBy("platform").agg(
        F.approx_count_distinct("campaign_name", rsd).cast("double").alias("campaigns_approx"),
        F.approx_count_distinct("ad_group_id", rsd).cast("double").alias("ad_groups_approx"),
    )


# Reference statements over the fact as ``unified_ads`` and the raw inputs,
# stating what each check returns.
_COST = sql.money("cost")

ROWS_BY_PLATFORM_SQL = """
SELECT platform, CAST(COUNT(*) AS BIGINT) AS rows
FROM unified_ads GROUP BY platform ORDER BY platform
"""

PLATFORM_TOTALS_SQL = f"""
SELECT platform,
       {sql.money_r2(_COST)} AS total_cost,
       CAST(SUM(impressions) AS BIGINT) AS total_impressions,
       CAST(SUM(conversions) AS BIGINT) AS total_conversions,
       {sql.ratio(_COST, "SUM(conversions)", 1, 2)} AS blended_cpa
FROM unified_ads GROUP BY platform ORDER BY platform
"""

DATE_COVERAGE_SQL = """
SELECT platform, MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days
FROM unified_ads GROUP BY platform
"""

OBJECTIVE_COVERAGE_SQL = """
SELECT campaign_name, campaign_objective, funnel_stage, CAST(COUNT(*) AS BIGINT) AS rows
FROM unified_ads GROUP BY campaign_name, campaign_objective, funnel_stage
ORDER BY campaign_objective NULLS FIRST, campaign_name NULLS FIRST
"""

UNMAPPED_CAMPAIGNS_SQL = """
SELECT platform, campaign_name, CAST(COUNT(*) AS BIGINT) AS rows
FROM unified_ads u
WHERE NOT EXISTS (SELECT 1 FROM campaign_objectives o WHERE o.campaign_name = u.campaign_name)
GROUP BY platform, campaign_name
"""

LOOKUP_DUPLICATE_NAMES_SQL = """
SELECT campaign_name, CAST(SUM(n) AS BIGINT) AS entries, CAST(COUNT(*) AS BIGINT) AS tag_versions
FROM (SELECT campaign_name, campaign_objective, funnel_stage, COUNT(*) AS n
      FROM campaign_objectives GROUP BY campaign_name, campaign_objective, funnel_stage)
GROUP BY campaign_name HAVING SUM(n) > 1
"""


def feed_union_sql(per_feed) -> str:
    """One SELECT per feed, made by ``per_feed`` from label, table, ad group column and column names, stacked."""
    return "\nUNION ALL\n".join(
        per_feed(p.label, p.table, p.ad_group_id, [f.name for f in FEED_TABLES[p.table].fields])
        for p in PLATFORMS
    )


GRAIN_DUPLICATES_SQL = feed_union_sql(
    lambda label, table, group_id, cols: f"""
SELECT '{label}' AS platform, date, campaign_id, {group_id} AS ad_group_id,
       CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) = 1 AS exact_copies
FROM (SELECT {", ".join(cols)}, COUNT(*) AS n FROM {table} GROUP BY {", ".join(cols)})
GROUP BY date, campaign_id, {group_id} HAVING SUM(n) > 1"""
)

CAMPAIGN_NAME_DRIFT_SQL = feed_union_sql(
    lambda label, table, group_id, cols: f"""
SELECT '{label}' AS platform, campaign_id,
       CAST(COUNT(DISTINCT campaign_name) AS BIGINT) AS distinct_names,
       CAST(COUNT(*) FILTER (WHERE campaign_name IS NULL) AS BIGINT) AS null_name_rows
FROM {table} GROUP BY campaign_id
HAVING COUNT(DISTINCT campaign_name) > 1 OR COUNT(*) FILTER (WHERE campaign_name IS NULL) > 0"""
)

FEED_FACT_RECONCILIATION_SQL = f"""
WITH feeds AS ({feed_union_sql(lambda label, table, group_id, cols: f'''
  SELECT '{label}' AS platform, COUNT(*) AS feed_rows,
         {sql.money("spend" if "spend" in cols else "cost")} AS feed_cost FROM {table}''')}),
facts AS (SELECT platform, COUNT(*) AS fact_rows, {_COST} AS fact_cost FROM unified_ads GROUP BY platform)
SELECT f.platform, CAST(feed_rows AS BIGINT) AS feed_rows,
       CAST(COALESCE(fact_rows, 0) AS BIGINT) AS fact_rows,
       CAST(COALESCE(fact_rows, 0) - feed_rows AS BIGINT) AS extra_rows,
       {sql.money_r2("feed_cost")} AS feed_cost, {sql.money_r2("fact_cost")} AS fact_cost
FROM feeds f LEFT JOIN facts USING (platform)
WHERE feed_rows > 0
"""
