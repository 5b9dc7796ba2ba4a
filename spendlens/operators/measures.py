"""Blended measures and the per-campaign tooltip values.

A blended KPI is a ratio of sums, never a mean of row ratios. Every measure
is computed in two steps: additive partial sums (``kpi_partials``), which
Spark combines map-side before the shuffle, and the final figures from those
sums (``kpi_figures``). The same two steps serve every grain, so a report by
platform, by day or by campaign is one ``groupBy`` with one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import sqltext as sql
from spendlens.functions.metrics import (
    mean_of,
    money_sum,
    money_total,
    plain_number,
    rate_sum,
    ratio,
    round_half_up,
    safe_div,
)
from spendlens.operators.unify import enrich_objectives

KPI_COLUMNS = [
    "total_spend",
    "impressions",
    "clicks",
    "conversions",
    "blended_cpa",
    "blended_ctr",
    "blended_cvr",
    "blended_cpc",
]


#: Gives the aggregate behind a measure by its name. ``fact_sums`` sums fact rows; ``presummed`` adds up
#: a table made by ``partial_sums``. Money and rates are exact decimals, so both give the same figures.
Sums = Callable[[str], Column]


def _with_social(value: str) -> Column:
    """Sum of ``value`` over the rows that report all three social counters."""
    complete = F.col("likes").isNotNull() & F.col("shares").isNotNull() & F.col("comments").isNotNull()
    return F.sum(F.when(complete, F.expr(value)))


QUARTERS = (25, 50, 75, 100)


def _fact_aggregates() -> dict[str, Column]:
    return {
        "_rows": F.count(F.lit(1)),
        "_cost": money_sum("cost"),
        "_impressions": F.sum("impressions"),
        "_clicks": F.sum("clicks"),
        "_conversions": F.sum("conversions"),
        "_ctr_sum": rate_sum("ctr"),
        "_ctr_n": F.count("ctr"),
        "_roas_sum": rate_sum("roas"),
        "_roas_n": F.count("roas"),
        "_quality_sum": rate_sum("quality_score"),
        "_quality_n": F.count("quality_score"),
        "_social_sum": rate_sum("social_engagement_rate"),
        "_social_n": F.count("social_engagement_rate"),
        "_interactions": _with_social("likes + shares + comments"),
        "_engaged_impressions": _with_social("impressions"),
        "_video_views": F.sum("video_views"),
        "_video_impressions": F.sum(F.when(F.col("video_views").isNotNull(), F.col("impressions"))),
        **{f"_watched_{q}": F.sum(f"video_watch_{q}") for q in QUARTERS},
        **{f"_viewed_{q}": F.sum(F.when(F.col(f"video_watch_{q}").isNotNull(), F.col("video_views"))) for q in QUARTERS},
    }


def fact_sums(name: str) -> Column:
    return _fact_aggregates()[name].alias(name)


def presummed(name: str) -> Column:
    return F.sum(name).alias(name)


def partial_sums(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every additive sum per group of ``by``; reports read it back with ``presummed``."""
    return fact.groupBy(*by).agg(*[total.alias(name) for name, total in _fact_aggregates().items()])


def tagged_sums(rows: DataFrame, objectives: DataFrame, by: Sequence[str] = ("platform",)) -> DataFrame:
    """Sums of untagged rows per ``by`` and campaign name, tagged afterwards; reports read them with ``presummed``.

    Only one row per group meets the lookup, however many rows a campaign has. A name with several
    lookup entries has its sums once per entry, as its rows would be.
    """
    return enrich_objectives(partial_sums(rows, [*by, "campaign_name"]), objectives)


def kpi_partials(sums: Sums = fact_sums) -> list[Column]:
    """Additive sums behind every KPI: exact cost, impressions, clicks, conversions."""
    return [sums(name) for name in ("_cost", "_impressions", "_clicks", "_conversions")]


def cpa_value(cost: str = "_cost", conversions: str = "_conversions") -> Column:
    """Unrounded blended cost per conversion from summed columns."""
    return safe_div(cost, conversions)


def kpi_figures() -> list[Column]:
    """The eight headline figures from the columns made by ``kpi_partials``."""
    return [
        money_total("_cost").alias("total_spend"),
        F.col("_impressions").alias("impressions"),
        F.col("_clicks").alias("clicks"),
        F.col("_conversions").alias("conversions"),
        ratio("_cost", "_conversions", 1, 2).alias("blended_cpa"),
        ratio("_clicks", "_impressions", 100, 4).alias("blended_ctr"),
        ratio("_conversions", "_clicks", 100, 4).alias("blended_cvr"),
        ratio("_cost", "_clicks", 1, 4).alias("blended_cpc"),
    ]


def kpi_summary(fact: DataFrame, by: Sequence[str] = (), sums: Sums = fact_sums) -> DataFrame:
    """The eight headline figures per group of ``by``; one row over everything when empty."""
    return fact.groupBy(*by).agg(*kpi_partials(sums)).select(*by, *kpi_figures())


def _single(fact: DataFrame, by: Sequence[str], name: str, sums: Sums) -> DataFrame:
    return kpi_summary(fact, by, sums).select(*by, name)


def blended_cpa(fact: DataFrame, by: Sequence[str] = (), sums: Sums = fact_sums) -> DataFrame:
    """Total cost over total conversions, to 2 places; spend without conversions counts."""
    return _single(fact, by, "blended_cpa", sums)


def blended_ctr(fact: DataFrame, by: Sequence[str] = (), sums: Sums = fact_sums) -> DataFrame:
    """Total clicks over total impressions, in percent, to 4 places."""
    return _single(fact, by, "blended_ctr", sums)


def blended_cvr(fact: DataFrame, by: Sequence[str] = (), sums: Sums = fact_sums) -> DataFrame:
    """Total conversions over total clicks, in percent, to 4 places."""
    return _single(fact, by, "blended_cvr", sums)


def blended_cpc(fact: DataFrame, by: Sequence[str] = (), sums: Sums = fact_sums) -> DataFrame:
    """Total cost over total clicks, to 4 places; the platforms' reported CPC is never read."""
    return _single(fact, by, "blended_cpc", sums)


def kpi_impressions(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Total impressions card."""
    return fact.agg(sums("_impressions").alias("impressions"))


def kpi_conversions(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Total conversions card."""
    return fact.agg(sums("_conversions").alias("conversions"))


def kpi_total_spend(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Total spend with the number of distinct campaign names and platforms behind it.

    Rows are first summed per platform and campaign name, so the distinct
    counts run over one row per campaign instead of one per fact row.
    """
    per_campaign = fact.groupBy("platform", "campaign_name").agg(sums("_cost"))
    return per_campaign.agg(
        money_total(F.sum("_cost")).alias("total_spend"),
        F.count_distinct("campaign_name").alias("campaigns"),
        F.count_distinct("platform").alias("platforms"),
    )


CAMPAIGN = ["platform", "campaign_name"]


def least_platform() -> Column:
    """The alphabetically least platform of a group, which the tooltips test.

    Add it once to any aggregation whose results use the tooltip or
    engagement columns. A group of one platform tests that platform; a mixed
    group passes the Google test only without Facebook rows, as the
    dashboard's formulas do.
    """
    return F.min("platform").alias("_least_platform")


def _is(platform: str) -> Column:
    return F.col("_least_platform") == F.lit(platform)


def roas_partials(sums: Sums = fact_sums) -> list[Column]:
    return [sums("_roas_sum"), sums("_roas_n")]


def roas_columns() -> list[Column]:
    """Google campaigns: mean row ROAS to 2 places and its label; others: NULL and ''."""
    mean = mean_of("_roas_sum", "_roas_n", 2)
    avg = F.when(_is("Google"), mean)
    label = F.when(_is("Google"), F.concat(F.lit("ROAS: "), plain_number(mean, 2), F.lit("x"))).otherwise(F.lit(""))
    return [avg.alias("avg_roas"), label.alias("roas_label")]


def quality_partials(sums: Sums = fact_sums) -> list[Column]:
    return [sums("_quality_sum"), sums("_quality_n")]


def quality_columns() -> list[Column]:
    """Google campaigns: mean quality score to a whole number and its label; others: NULL and ''."""
    mean = mean_of("_quality_sum", "_quality_n", 0)
    avg = F.when(_is("Google"), mean)
    label = F.when(_is("Google"), F.concat(F.lit("Quality Score: "), plain_number(mean, 0), F.lit("/10"))).otherwise(F.lit(""))
    return [avg.alias("avg_quality_score"), label.alias("quality_score_label")]


def engagement_partials(sums: Sums = fact_sums) -> list[Column]:
    """Sums behind the TikTok social engagement rate, over rows with all three counters."""
    return [sums("_interactions"), sums("_engaged_impressions")]


def engagement_value() -> Column:
    """Unrounded TikTok engagement rate in percent; NULL for other platforms."""
    return F.when(_is("TikTok"), safe_div("_interactions", "_engaged_impressions") * F.lit(100.0))


def engagement_rate() -> Column:
    return round_half_up(engagement_value(), 4)


def roas_label(fact: DataFrame, by: Sequence[str] = CAMPAIGN, sums: Sums = fact_sums) -> DataFrame:
    """Per group (a campaign by default), the Google ROAS tooltip: plain mean of row ROAS and ``ROAS: 9.81x``."""
    return fact.groupBy(*by).agg(least_platform(), *roas_partials(sums)).select(*by, *roas_columns())


def quality_score_label(fact: DataFrame, by: Sequence[str] = CAMPAIGN, sums: Sums = fact_sums) -> DataFrame:
    """Per group (a campaign by default), the Google quality score tooltip: ``Quality Score: 9/10``."""
    return fact.groupBy(*by).agg(least_platform(), *quality_partials(sums)).select(*by, *quality_columns())


def tiktok_engagement(fact: DataFrame, by: Sequence[str] = CAMPAIGN, sums: Sums = fact_sums) -> DataFrame:
    """Per group (a campaign by default), TikTok engagement as a ratio of sums and as a plain mean of row rates."""
    return fact.groupBy(*by).agg(
        least_platform(), *engagement_partials(sums), sums("_social_sum"), sums("_social_n")
    ).select(
        *by,
        engagement_rate().alias("tiktok_engagement_rate"),
        F.when(_is("TikTok"), mean_of("_social_sum", "_social_n", 4)).alias("avg_social_engagement_rate"),
    )


# Reference statements over the fact as ``unified_ads``.
_COST = sql.money("cost")
_COMPLETE = "likes IS NOT NULL AND shares IS NOT NULL AND comments IS NOT NULL"


def kpi_summary_sql(by: Sequence[str] = (), order: Sequence[str] = ()) -> str:
    """The eight headline figures per group of ``by`` as one SQL statement."""
    keys = ", ".join(by)
    lead = f"{keys}, " if by else ""
    group = f" GROUP BY {keys}" if by else ""
    sort = f" ORDER BY {', '.join(order)}" if order else ""
    return f"""
SELECT {lead}{sql.money_r2(_COST)} AS total_spend,
       CAST(SUM(impressions) AS BIGINT) AS impressions,
       CAST(SUM(clicks) AS BIGINT) AS clicks,
       CAST(SUM(conversions) AS BIGINT) AS conversions,
       {sql.ratio(_COST, "SUM(conversions)", 1, 2)} AS blended_cpa,
       {sql.ratio("SUM(clicks)", "SUM(impressions)", 100, 4)} AS blended_ctr,
       {sql.ratio("SUM(conversions)", "SUM(clicks)", 100, 4)} AS blended_cvr,
       {sql.ratio(_COST, "SUM(clicks)", 1, 4)} AS blended_cpc
FROM unified_ads{group}{sort}
"""


KPI_SUMMARY_SQL = kpi_summary_sql()
BLENDED_CPA_SQL = f"SELECT blended_cpa FROM ({KPI_SUMMARY_SQL})"
BLENDED_CTR_SQL = f"SELECT blended_ctr FROM ({KPI_SUMMARY_SQL})"
BLENDED_CVR_SQL = f"SELECT blended_cvr FROM ({KPI_SUMMARY_SQL})"
BLENDED_CPC_SQL = f"SELECT blended_cpc FROM ({KPI_SUMMARY_SQL})"
KPI_IMPRESSIONS_SQL = "SELECT CAST(SUM(impressions) AS BIGINT) AS impressions FROM unified_ads"
KPI_CONVERSIONS_SQL = "SELECT CAST(SUM(conversions) AS BIGINT) AS conversions FROM unified_ads"

KPI_TOTAL_SPEND_SQL = f"""
SELECT {sql.money_r2(_COST)} AS total_spend,
       CAST(COUNT(DISTINCT campaign_name) AS BIGINT) AS campaigns,
       CAST(COUNT(DISTINCT platform) AS BIGINT) AS platforms
FROM unified_ads
"""

ROAS_LABEL_SQL = f"""
SELECT platform, campaign_name,
       CASE WHEN platform = 'Google' THEN {sql.mean("roas", 2)} END AS avg_roas,
       CASE WHEN platform = 'Google' THEN 'ROAS: ' || {sql.plain(sql.mean("roas", 2), 2)} || 'x' ELSE '' END
         AS roas_label
FROM unified_ads GROUP BY platform, campaign_name
"""

QUALITY_SCORE_LABEL_SQL = f"""
SELECT platform, campaign_name,
       CASE WHEN platform = 'Google' THEN {sql.mean("quality_score", 0)} END AS avg_quality_score,
       CASE WHEN platform = 'Google'
            THEN 'Quality Score: ' || {sql.plain(sql.mean("quality_score", 0), 0)} || '/10' ELSE '' END
         AS quality_score_label
FROM unified_ads GROUP BY platform, campaign_name
"""

TIKTOK_ENGAGEMENT_SQL = f"""
SELECT platform, campaign_name,
       CASE WHEN platform = 'TikTok' THEN {sql.ratio(
           f"SUM(CASE WHEN {_COMPLETE} THEN likes + shares + comments END)",
           f"SUM(CASE WHEN {_COMPLETE} THEN impressions END)", 100, 4)} END AS tiktok_engagement_rate,
       CASE WHEN platform = 'TikTok' THEN {sql.mean("social_engagement_rate", 4)} END
         AS avg_social_engagement_rate
FROM unified_ads GROUP BY platform, campaign_name
"""
