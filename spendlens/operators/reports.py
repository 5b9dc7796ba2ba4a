"""The dashboard's sheets: trends, allocations, rankings and weekday views.

Every sheet aggregates the fact first and only then compares groups. Shares
and reference lines come from totals computed over the already aggregated
groups: a window over the few groups of platforms, objectives or weekdays, so
no step ever gathers fact rows into a single task. Rankings over campaigns use
``rank_by``, which spreads the sort over the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import sqltext as sql
from spendlens.functions.metrics import (
    day_order,
    mean_of,
    money_total,
    ratio,
    round_half_up,
    safe_div,
)
from spendlens.operators.measures import (
    CAMPAIGN,
    fact_sums,
    KPI_COLUMNS,
    KPI_SUMMARY_SQL,
    QUARTERS,
    Sums,
    cpa_value,
    engagement_partials,
    engagement_rate,
    kpi_summary,
    least_platform,
)
from spendlens.operators.ranking import rank_by


def with_grand_totals(groups: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Attach totals over all rows of ``groups`` (name to aggregate) to every group row.

    Meant for a handful of group rows, one per platform, objective or
    weekday: a window over all of them gathers those rows in one task and
    reads the groups once, where a join with their own aggregate would
    compute them twice.
    """
    everything = Window.partitionBy(F.lit(0))
    return groups.select("*", *[agg.over(everything).alias(name) for name, agg in totals.items()])


def with_group_totals(groups: DataFrame, by: Sequence[str], totals: Sequence[Column]) -> DataFrame:
    """Attach totals per ``by`` (few values, such as platforms) to every group row."""
    per = groups.groupBy(*by).agg(*totals)
    return groups.join(F.broadcast(per), list(by), "left")


def daily_spend_trend(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Cost per day and platform; days without rows stay absent, never zero-filled."""
    return (
        fact.groupBy("date", "platform")
        .agg(sums("_cost"))
        .select("date", "platform", money_total("_cost").alias("total_cost"))
        .orderBy("date", "platform")
    )


def spend_allocation(fact: DataFrame, by: Sequence[str], sums: Sums = fact_sums) -> DataFrame:
    """Cost per group of ``by`` and its percentage of all cost, from unrounded sums."""
    groups = fact.groupBy(*by).agg(sums("_cost"))
    joined = with_grand_totals(groups, {"_all_cost": F.sum("_cost")})
    return joined.select(
        *by,
        money_total("_cost").alias("total_cost"),
        ratio("_cost", "_all_cost", 100, 4).alias("spend_share"),
    )


def budget_allocation(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Each platform's percentage of total spend."""
    return spend_allocation(fact, ["platform"], sums)


def objective_spend_allocation(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Each campaign objective's percentage of total spend, untagged spend as its own group."""
    return spend_allocation(fact, ["campaign_objective"], sums)


def cpa_by_platform(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Spend and blended CPA per platform beside the CPA over all rows."""
    groups = fact.groupBy("platform").agg(sums("_cost"), sums("_conversions"))
    joined = with_grand_totals(groups, {"_all_cost": F.sum("_cost"), "_all_conversions": F.sum("_conversions")})
    return joined.select(
        "platform",
        money_total("_cost").alias("total_cost"),
        ratio("_cost", "_conversions", 1, 2).alias("blended_cpa"),
        ratio("_all_cost", "_all_conversions", 1, 2).alias("overall_cpa"),
    )


def blended_cpm_by_platform(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Spend, impressions and cost per thousand impressions per platform, as a ratio of sums."""
    return (
        fact.groupBy("platform")
        .agg(sums("_cost"), sums("_impressions").alias("impressions"))
        .orderBy("platform")
        .select(
            "platform",
            money_total("_cost").alias("total_cost"),
            "impressions",
            ratio("_cost", "impressions", 1000, 4).alias("blended_cpm"),
        )
    )


def video_view_rate_by_platform(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Video views per impression per platform, in percent, as a ratio of sums.

    Only rows that report their video views count on both sides, so a
    missing counter does not dilute the rate; a platform without video
    (Google) keeps its row with NULL figures.
    """
    return (
        fact.groupBy("platform")
        .agg(sums("_video_views"), sums("_video_impressions"))
        .withColumnsRenamed({"_video_views": "video_views", "_video_impressions": "video_impressions"})
        .orderBy("platform")
        .select(
            "platform",
            "video_views",
            "video_impressions",
            ratio("video_views", "video_impressions", 100, 4).alias("blended_video_view_rate"),
        )
    )


def campaign_summary(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Every campaign with its tags and blended CPA, cheapest first, undefined CPA last."""
    keys = ["campaign_name", "platform", "campaign_objective", "funnel_stage"]
    return (
        fact.groupBy(*keys)
        .agg(sums("_cost"), sums("_conversions"))
        .withColumn("_cpa", cpa_value())
        .orderBy(F.asc_nulls_last("_cpa"))
        .select(*keys, ratio("_cost", "_conversions", 1, 2).alias("blended_cpa"))
    )


def campaign_cpa_ranking(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """All campaigns ranked by unrounded blended CPA (ties share a rank, undefined CPA last).

    TikTok campaigns carry their social engagement rate beside the rank.
    """
    groups = (
        fact.groupBy(*CAMPAIGN)
        .agg(
            sums("_cost"),
            sums("_conversions"),
            least_platform(),
            *engagement_partials(sums),
        )
        .withColumn("_cpa", cpa_value())
    )
    ranked = rank_by(groups, "_cpa", name="cpa_rank")
    return ranked.select(
        "cpa_rank",
        *CAMPAIGN,
        ratio("_cost", "_conversions", 1, 2).alias("blended_cpa"),
        engagement_rate().alias("tiktok_engagement_rate"),
    )


def _ctr_partials(sums: Sums = fact_sums) -> list[Column]:
    return [
        sums("_clicks"),
        sums("_impressions"),
        sums("_ctr_sum"),
        sums("_ctr_n"),
    ]


def ctr_by_day_of_week(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """CTR per weekday, Monday first, as a plain mean of row CTR and blended, with the overall line."""
    days = fact.groupBy("day_of_week_num", "day_of_week").agg(*_ctr_partials(sums))
    joined = with_grand_totals(
        days,
        {
            "_all_clicks": F.sum("_clicks"),
            "_all_impressions": F.sum("_impressions"),
            "_all_ctr_sum": F.sum("_ctr_sum"),
            "_all_ctr_n": F.sum("_ctr_n"),
        },
    )
    return joined.select(
        day_order("day_of_week_num").alias("day_order"),
        "day_of_week",
        mean_of("_ctr_sum", "_ctr_n", 4).alias("avg_ctr"),
        ratio("_clicks", "_impressions", 100, 4).alias("blended_ctr"),
        mean_of("_all_ctr_sum", "_all_ctr_n", 4).alias("overall_avg_ctr"),
        ratio("_all_clicks", "_all_impressions", 100, 4).alias("overall_blended_ctr"),
    ).orderBy("day_order")


def ctr_by_day_of_week_by_platform(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """CTR per platform and weekday, Monday first, as a plain mean of row CTR and blended."""
    return (
        fact.groupBy("platform", "day_of_week_num", "day_of_week")
        .agg(*_ctr_partials(sums))
        .select(
            "platform",
            day_order("day_of_week_num").alias("day_order"),
            "day_of_week",
            mean_of("_ctr_sum", "_ctr_n", 4).alias("avg_ctr"),
            ratio("_clicks", "_impressions", 100, 4).alias("blended_ctr"),
        )
        .orderBy("platform", "day_order")
    )


# KPI cards shown on the scorecard, in display order.
SCORECARD_KPIS = [
    "total_spend",
    "impressions",
    "conversions",
    "blended_cpa",
    "blended_ctr",
    "blended_cvr",
    "blended_cpc",
]

# The cards highlighted for each selectable campaign objective.
OBJECTIVE_HIGHLIGHTS = {
    "Awareness": ["impressions", "blended_ctr"],
    "Traffic": ["blended_ctr", "blended_cpc"],
    "Conversion": ["conversions", "blended_cpa"],
    "Engagement": ["blended_cvr", "impressions"],
    "All": ["total_spend"],
}


def objective_scorecard(
    fact: DataFrame,
    selected: str = "Conversion",
    highlights: dict[str, list[str]] | None = None,
    sums: Sums = fact_sums,
) -> DataFrame:
    """The seven KPI cards as rows, flagging the cards that matter for ``selected``.

    The selection changes only the flags, never the rows the values are computed from.
    """
    mapping = OBJECTIVE_HIGHLIGHTS if highlights is None else highlights
    if selected not in mapping:
        raise ValueError(f"unknown objective {selected!r}; expected one of {sorted(mapping)}")
    marked = mapping[selected]
    summary = kpi_summary(fact, sums=sums).select(*[F.col(k).cast("double").alias(k) for k in SCORECARD_KPIS])
    cards = summary.unpivot([], SCORECARD_KPIS, "kpi", "value")
    return cards.select("kpi", "value", F.col("kpi").isin(marked).alias("highlighted"))


def weekend_ctr_lift(fact: DataFrame, by: Sequence[str] = ("platform",), sums: Sums = fact_sums) -> DataFrame:
    """Blended CTR on weekends, on weekdays and over the whole week, and the weekend lift in points."""
    weekend = F.col("day_of_week_num").isin(1, 7)
    weekday = F.col("day_of_week_num").between(2, 6)
    days = fact.groupBy(*by, "day_of_week_num").agg(sums("_clicks"), sums("_impressions"))
    weeks = days.groupBy(*by).agg(
        *[F.sum(F.when(part, F.col(c))).alias(f"_{name}{c}") for name, part in (("we", weekend), ("wd", weekday)) for c in ("_clicks", "_impressions")],
        F.sum("_clicks").alias("_clicks"),
        F.sum("_impressions").alias("_impressions"),
    )
    we = safe_div("_we_clicks", "_we_impressions") * F.lit(100.0)
    overall = safe_div("_clicks", "_impressions") * F.lit(100.0)
    return weeks.select(
        *by,
        round_half_up(we, 4).alias("weekend_ctr"),
        ratio("_wd_clicks", "_wd_impressions", 100, 4).alias("weekday_ctr"),
        round_half_up(overall, 4).alias("overall_ctr"),
        round_half_up(we - overall, 4).alias("lift_points"),
    )


def video_completion_by_campaign(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Blended watch-through rates of TikTok campaigns at each quarter of the video.

    Each quarter's rate divides its watch count by the views of the rows that
    report that quarter, so a missing counter does not dilute the rate.
    """
    campaigns = (
        fact.where(F.col("platform") == F.lit("TikTok"))
        .groupBy("campaign_name")
        .agg(sums("_video_views"), *[sums(f"_{kind}_{q}") for kind in ("watched", "viewed") for q in QUARTERS])
    )
    return campaigns.select(
        "campaign_name",
        F.col("_video_views").alias("video_views"),
        *[ratio(f"_watched_{q}", f"_viewed_{q}", 100, 4).alias(f"watch_{q}_rate") for q in QUARTERS],
    )


def kpi_report(fact: DataFrame, by: Sequence[str], order: Sequence[str] = (), sums: Sums = fact_sums) -> DataFrame:
    """The eight headline figures per group, optionally sorted."""
    out = kpi_summary(fact, by, sums)
    return out.orderBy(*order) if order else out


__all__ = [
    "KPI_COLUMNS",
    "OBJECTIVE_HIGHLIGHTS",
    "SCORECARD_KPIS",
    "blended_cpm_by_platform",
    "budget_allocation",
    "campaign_cpa_ranking",
    "campaign_summary",
    "cpa_by_platform",
    "ctr_by_day_of_week",
    "ctr_by_day_of_week_by_platform",
    "daily_spend_trend",
    "kpi_report",
    "objective_scorecard",
    "objective_spend_allocation",
    "spend_allocation",
    "video_completion_by_campaign",
    "video_view_rate_by_platform",
    "weekend_ctr_lift",
    "with_grand_totals",
    "with_group_totals",
]


# Reference statements over the fact as ``unified_ads``.
_COST = sql.money("cost")
_COMPLETE = "likes IS NOT NULL AND shares IS NOT NULL AND comments IS NOT NULL"

DAILY_SPEND_TREND_SQL = f"""
SELECT date, platform, {sql.money_r2(_COST)} AS total_cost
FROM unified_ads GROUP BY date, platform ORDER BY date, platform
"""

CAMPAIGN_SUMMARY_SQL = f"""
SELECT campaign_name, platform, campaign_objective, funnel_stage,
       {sql.ratio(_COST, "SUM(conversions)", 1, 2)} AS blended_cpa
FROM unified_ads GROUP BY campaign_name, platform, campaign_objective, funnel_stage
ORDER BY {sql.d(_COST, "SUM(conversions)")} ASC NULLS LAST
"""


def spend_allocation_sql(by: str) -> str:
    return f"""
SELECT {by}, {sql.money_r2("c")} AS total_cost, {sql.ratio("c", "SUM(c) OVER ()", 100, 4)} AS spend_share
FROM (SELECT {by}, {_COST} AS c FROM unified_ads GROUP BY {by})
"""


BUDGET_ALLOCATION_SQL = spend_allocation_sql("platform")
OBJECTIVE_SPEND_ALLOCATION_SQL = spend_allocation_sql("campaign_objective")

CPA_BY_PLATFORM_SQL = f"""
SELECT platform, {sql.money_r2("c")} AS total_cost, {sql.ratio("c", "v", 1, 2)} AS blended_cpa,
       {sql.ratio("SUM(c) OVER ()", "SUM(v) OVER ()", 1, 2)} AS overall_cpa
FROM (SELECT platform, {_COST} AS c, SUM(conversions) AS v FROM unified_ads GROUP BY platform)
"""

BLENDED_CPM_BY_PLATFORM_SQL = f"""
SELECT platform, {sql.money_r2(_COST)} AS total_cost, CAST(SUM(impressions) AS BIGINT) AS impressions,
       {sql.ratio(_COST, "SUM(impressions)", 1000, 4)} AS blended_cpm
FROM unified_ads GROUP BY platform ORDER BY platform
"""

VIDEO_VIEW_RATE_BY_PLATFORM_SQL = f"""
SELECT platform, CAST(SUM(video_views) AS BIGINT) AS video_views,
       CAST(SUM(CASE WHEN video_views IS NOT NULL THEN impressions END) AS BIGINT) AS video_impressions,
       {sql.ratio("SUM(video_views)", "SUM(CASE WHEN video_views IS NOT NULL THEN impressions END)", 100, 4)}
           AS blended_video_view_rate
FROM unified_ads GROUP BY platform ORDER BY platform
"""

CAMPAIGN_CPA_RANKING_SQL = f"""
SELECT CAST(RANK() OVER (ORDER BY {sql.d("c", "v")} ASC NULLS LAST) AS BIGINT) AS cpa_rank,
       platform, campaign_name, {sql.ratio("c", "v", 1, 2)} AS blended_cpa,
       CASE WHEN platform = 'TikTok' THEN {sql.ratio("i", "ei", 100, 4)} END AS tiktok_engagement_rate
FROM (SELECT platform, campaign_name, {_COST} AS c, SUM(conversions) AS v,
             SUM(CASE WHEN {_COMPLETE} THEN likes + shares + comments END) AS i,
             SUM(CASE WHEN {_COMPLETE} THEN impressions END) AS ei
      FROM unified_ads GROUP BY platform, campaign_name)
"""

_DAY_ORDER = "CAST((day_of_week_num + 5) % 7 + 1 AS BIGINT)"

CTR_BY_DAY_OF_WEEK_SQL = f"""
SELECT {_DAY_ORDER} AS day_order, day_of_week,
       {sql.mean_of("u", "n", 4)} AS avg_ctr,
       {sql.ratio("cl", "im", 100, 4)} AS blended_ctr,
       {sql.mean_of("SUM(u) OVER ()", "SUM(n) OVER ()", 4)} AS overall_avg_ctr,
       {sql.ratio("SUM(cl) OVER ()", "SUM(im) OVER ()", 100, 4)} AS overall_blended_ctr
FROM (SELECT day_of_week_num, day_of_week, {sql.rate_units("ctr")} AS u, COUNT(ctr) AS n,
             SUM(clicks) AS cl, SUM(impressions) AS im
      FROM unified_ads GROUP BY day_of_week_num, day_of_week)
ORDER BY day_order
"""

CTR_BY_DAY_OF_WEEK_BY_PLATFORM_SQL = f"""
SELECT platform, {_DAY_ORDER} AS day_order, day_of_week,
       {sql.mean("ctr", 4)} AS avg_ctr,
       {sql.ratio("SUM(clicks)", "SUM(impressions)", 100, 4)} AS blended_ctr
FROM unified_ads GROUP BY platform, day_of_week_num, day_of_week
ORDER BY platform, day_order
"""

VIDEO_COMPLETION_BY_CAMPAIGN_SQL = f"""
SELECT campaign_name, CAST(SUM(video_views) AS BIGINT) AS video_views,
{",".join(
    f'''
       {sql.ratio(f"SUM(video_watch_{q})", f"SUM(CASE WHEN video_watch_{q} IS NOT NULL THEN video_views END)", 100, 4)}
         AS watch_{q}_rate'''
    for q in QUARTERS
)}
FROM unified_ads WHERE platform = 'TikTok' GROUP BY campaign_name
"""


def objective_scorecard_sql(selected: str = "Conversion") -> str:
    """The seven cards over ``unified_ads`` with the highlight of ``selected``."""
    marked = ", ".join(f"'{k}'" for k in OBJECTIVE_HIGHLIGHTS[selected])
    cards = "\nUNION ALL\n".join(
        f"SELECT '{k}' AS kpi, CAST({k} AS DOUBLE) AS value FROM s" for k in SCORECARD_KPIS
    )
    return f"""
WITH s AS ({KPI_SUMMARY_SQL})
SELECT kpi, value, kpi IN ({marked}) AS highlighted FROM ({cards})
"""


OBJECTIVE_SCORECARD_SQL = objective_scorecard_sql("Conversion")


def weekend_ctr_lift_sql(by: str) -> str:
    """Weekend, weekday and whole-week blended CTR per ``by`` over ``unified_ads``."""
    def part(days: str) -> str:
        return sql.d(
            f"SUM(CASE WHEN day_of_week_num IN ({days}) THEN clicks END)",
            f"SUM(CASE WHEN day_of_week_num IN ({days}) THEN impressions END)",
        )

    return f"""
SELECT {by}, {sql.r("we", 4)} AS weekend_ctr, {sql.r("wd", 4)} AS weekday_ctr,
       {sql.r("ov", 4)} AS overall_ctr, {sql.r("we - ov", 4)} AS lift_points
FROM (SELECT {by}, {part("1, 7")} * 100.0 AS we, {part("2, 3, 4, 5, 6")} * 100.0 AS wd,
             {sql.d("SUM(clicks)", "SUM(impressions)")} * 100.0 AS ov
      FROM unified_ads GROUP BY {by})
"""


WEEKEND_CTR_LIFT_SQL = weekend_ctr_lift_sql("platform")
