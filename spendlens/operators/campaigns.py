"""Reports for budget decisions per campaign: pacing, reach, search share, returns and waste.

All sum the rows per campaign (or ad group) and day first. What follows, windows over a
campaign's days included, handles at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import sqltext as sql
from spendlens.functions.metrics import exact_mean, money_sum, money_total, ratio, round_half_up, safe_div
from spendlens.operators.audits import feed_union_sql
from spendlens.operators.measures import CAMPAIGN, Sums, fact_sums
from spendlens.operators.reports import with_group_totals
from spendlens.sources.tables import materialize


def daily_pacing_by_campaign(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Share of a campaign's spend used up by each day, beside the share of its running time that has passed.

    The running time goes from the campaign's first day to its last, days without rows included.
    A positive ``pacing_gap`` means that the campaign spends ahead of an even pace.
    """
    days = fact.groupBy("date", *CAMPAIGN).agg(sums("_cost"))
    campaign = Window.partitionBy(*CAMPAIGN)
    so_far = campaign.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first, last = F.min("date").over(campaign), F.max("date").over(campaign)
    shares = days.select(
        "date",
        *CAMPAIGN,
        "_cost",
        F.sum("_cost").over(so_far).alias("_so_far"),
        F.sum("_cost").over(campaign).alias("_total"),
        (F.datediff("date", first) + 1).alias("_day"),
        (F.datediff(last, first) + 1).alias("_days"),
    )
    spent, passed = (safe_div(a, b) * F.lit(100.0) for a, b in (("_so_far", "_total"), ("_day", "_days")))
    return shares.select(
        "date",
        *CAMPAIGN,
        money_total("_cost").alias("total_spend"),
        money_total("_so_far").alias("cumulative_spend"),
        round_half_up(spent, 4).alias("spend_share"),
        round_half_up(passed, 4).alias("period_share"),
        round_half_up(spent - passed, 4).alias("pacing_gap"),
    )


def search_impression_share_by_campaign(google: DataFrame) -> DataFrame:
    """Search impression share and mean quality score per Google campaign and week, Monday first.

    The share is the impressions received over those available, not a mean of row shares.
    """
    share = F.col("search_impression_share")
    received = F.when(share > 0, F.col("impressions"))
    return (
        google.where(share.isNotNull() | F.col("quality_score").isNotNull())
        .groupBy("campaign_name", F.date_trunc("week", "date").cast("date").alias("week_start"))
        .agg(
            F.sum(received).alias("_received"),
            F.sum(F.try_divide(received, share)).alias("_available"),
            exact_mean("quality_score", 2).alias("avg_quality_score"),
        )
        .select(
            "campaign_name",
            "week_start",
            ratio("_received", "_available", 1, 4).alias("search_impression_share"),
            "avg_quality_score",
        )
    )


def reach_frequency_by_campaign(facebook: DataFrame) -> DataFrame:
    """Bounds of the people that each Facebook campaign reached, and impressions per person and day.

    The same people may be reached on several days, so daily reach does not add up: the campaign's
    reach lies between the largest of one row and the sum of all.
    """
    days = facebook.groupBy("campaign_name", "date").agg(
        F.max("reach").alias("_largest"),
        F.sum("reach").alias("_reach"),
        F.sum(F.when(F.col("reach").isNotNull(), F.col("impressions"))).alias("_impressions"),
        F.sum(F.when(F.col("impressions").isNotNull(), F.col("reach"))).alias("_reached"),
    )
    return days.groupBy("campaign_name").agg(
        F.max("_largest").alias("reach_at_least"),
        F.sum("_reach").alias("reach_at_most"),
        F.count("_largest").alias("reach_days"),
        ratio(F.sum("_impressions"), F.sum("_reached"), 1, 2).alias("daily_frequency"),
    )


def marginal_conversions_by_campaign(rows: DataFrame) -> DataFrame:
    """Conversions that came with each further 100 of daily spend, beside the campaign's average per 100.

    ``rows`` is the untagged fact. The first is the slope of a least-squares line through the
    campaign's days; below the average it means diminishing returns.
    """
    days = rows.groupBy(*CAMPAIGN, "date").agg(money_sum("cost").alias("_cost"), F.sum("conversions").alias("_conversions")).dropna(
        subset=["_cost", "_conversions"]
    )
    spend = F.col("_cost").cast("double")
    campaigns = rows.select(*CAMPAIGN).distinct()
    lines = days.groupBy(*CAMPAIGN).agg(
        F.count(F.lit(1)).alias("days"),
        ratio(F.sum("_conversions"), F.sum("_cost"), 100, 4).alias("average_conversions"),
        F.when(F.min("_cost") < F.max("_cost"), round_half_up(F.regr_slope(F.col("_conversions").cast("double"), spend) * 100.0, 4)).alias(
            "marginal_conversions"
        ),
    )
    same = [campaigns[c].eqNullSafe(lines[c]) for c in CAMPAIGN]
    return campaigns.join(lines, same, "left").select(
        *[campaigns[c] for c in CAMPAIGN], F.coalesce("days", F.lit(0).cast("long")).alias("days"), "average_conversions", "marginal_conversions"
    )


def wasted_spend_by_ad_group(rows: DataFrame) -> DataFrame:
    """Ad groups that cost money without one conversion, and the conversions that it buys elsewhere.

    ``rows`` is the untagged fact. ``expected_conversions`` is what the same money buys at the
    platform's blended cost per conversion. Ad groups that never report conversions are left out.
    """
    key = ["platform", "campaign_id", "ad_group_id"]
    days = rows.groupBy(*key, "date").agg(
        money_sum("cost").alias("_cost"), F.sum("conversions").alias("_conversions"), F.sum("clicks").alias("_clicks"), F.max("cost").alias("_highest")
    )
    # One row per ad group, read twice below: computed once into the shared checkpoint folder.
    groups = materialize(
        days.groupBy(*key).agg(
            F.sum("_cost").alias("_cost"),
            F.sum("_conversions").alias("_conversions"),
            F.sum("_clicks").alias("clicks"),
            F.count_if(F.col("_highest") > 0).alias("spend_days"),
        )
    )
    totals = [F.sum("_cost").alias("_platform_cost"), F.sum("_conversions").alias("_platform_conversions")]
    wasted = with_group_totals(groups, ["platform"], totals).where("_cost > 0 AND _conversions = 0")
    return wasted.select(
        *key,
        money_total("_cost").alias("total_cost"),
        "clicks",
        "spend_days",
        round_half_up(F.col("_cost").cast("double") * safe_div("_platform_conversions", "_platform_cost"), 2).alias("expected_conversions"),
    )


# Reference statements; the first is over the fact as ``unified_ads``, the others over the feeds.
_COST = sql.money("cost")

DAILY_PACING_BY_CAMPAIGN_SQL = f"""
SELECT date, platform, campaign_name, {sql.money_r2("c")} AS total_spend, {sql.money_r2("so_far")} AS cumulative_spend,
       {sql.r("spent", 4)} AS spend_share, {sql.r("passed", 4)} AS period_share, {sql.r("spent - passed", 4)} AS pacing_gap
FROM (SELECT *, {sql.d("so_far", "SUM(c) OVER (PARTITION BY platform, campaign_name)")} * 100.0 AS spent,
             CAST(date - MIN(date) OVER (PARTITION BY platform, campaign_name) + 1 AS DOUBLE)
               / (MAX(date) OVER (PARTITION BY platform, campaign_name)
                  - MIN(date) OVER (PARTITION BY platform, campaign_name) + 1) * 100.0 AS passed
      FROM (SELECT *, SUM(c) OVER (PARTITION BY platform, campaign_name ORDER BY date) AS so_far
            FROM (SELECT date, platform, campaign_name, {_COST} AS c
                  FROM unified_ads GROUP BY date, platform, campaign_name)))
"""

_RECEIVED = "CASE WHEN search_impression_share > 0 THEN impressions END"
SEARCH_IMPRESSION_SHARE_BY_CAMPAIGN_SQL = f"""
SELECT campaign_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
       {sql.ratio(f"SUM({_RECEIVED})", f"SUM({_RECEIVED} / search_impression_share)", 1, 4)} AS search_impression_share,
       {sql.mean("quality_score", 2)} AS avg_quality_score
FROM google_ads WHERE search_impression_share IS NOT NULL OR quality_score IS NOT NULL
GROUP BY campaign_name, week_start
"""

_BOTH = "reach IS NOT NULL AND impressions IS NOT NULL"
REACH_FREQUENCY_BY_CAMPAIGN_SQL = f"""
SELECT campaign_name, MAX(reach) AS reach_at_least, CAST(SUM(reach) AS BIGINT) AS reach_at_most,
       COUNT(DISTINCT CASE WHEN reach IS NOT NULL THEN date END) AS reach_days,
       {sql.ratio(f"SUM(CASE WHEN {_BOTH} THEN impressions END)", f"SUM(CASE WHEN {_BOTH} THEN reach END)", 1, 2)} AS daily_frequency
FROM facebook_ads GROUP BY campaign_name
"""

_FEEDS = feed_union_sql(
    lambda label, table, group_id, cols: f"""
SELECT '{label}' AS platform, date, campaign_id, campaign_name, {group_id} AS ad_group_id, clicks, conversions,
       {"spend" if "spend" in cols else "cost"} AS cost FROM {table}"""
)

MARGINAL_CONVERSIONS_BY_CAMPAIGN_SQL = f"""
SELECT platform, campaign_name, COUNT(*) FILTER (WHERE known) AS days,
       {sql.ratio("SUM(v) FILTER (WHERE known)", "SUM(c) FILTER (WHERE known)", 100, 4)} AS average_conversions,
       CASE WHEN COUNT(DISTINCT c) FILTER (WHERE known) > 1
            THEN {sql.r("REGR_SLOPE(CAST(v AS DOUBLE), CAST(c AS DOUBLE)) * 100.0", 4)} END AS marginal_conversions
FROM (SELECT *, c IS NOT NULL AND v IS NOT NULL AS known
      FROM (SELECT platform, campaign_name, date, {_COST} AS c, SUM(conversions) AS v
            FROM ({_FEEDS}) GROUP BY platform, campaign_name, date))
GROUP BY platform, campaign_name
"""

WASTED_SPEND_BY_AD_GROUP_SQL = f"""
SELECT platform, campaign_id, ad_group_id, {sql.money_r2("c")} AS total_cost, clicks, spend_days,
       {sql.r(f"CAST(c AS DOUBLE) * {sql.d('all_v', 'all_c')}", 2)} AS expected_conversions
FROM (SELECT *, SUM(c) OVER (PARTITION BY platform) AS all_c, SUM(v) OVER (PARTITION BY platform) AS all_v
      FROM (SELECT platform, campaign_id, ad_group_id, {_COST} AS c, SUM(conversions) AS v, CAST(SUM(clicks) AS BIGINT) AS clicks,
                   COUNT(DISTINCT CASE WHEN cost > 0 THEN date END) AS spend_days
            FROM ({_FEEDS}) GROUP BY platform, campaign_id, ad_group_id))
WHERE c > 0 AND v = 0
"""
