"""Budget findings: efficiency gaps, outliers, leaders and a spend shift projection.

Each finding aggregates the fact to one row per platform or per campaign
first. Comparisons across groups then run over those small aggregates:
per-platform totals are broadcast back, ranks over platforms use a window
over at most one row per platform, and ranks over campaigns use ``rank_by``,
which spreads the sort over the cluster. Top-k lists use ``orderBy().limit``,
which Spark plans as a per-partition top-k followed by a merge of k rows per
partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import sqltext as sql
from spendlens.functions.metrics import ratio, round_half_up, safe_div
from spendlens.operators.measures import (
    CAMPAIGN,
    fact_sums,
    Sums,
    cpa_value,
    engagement_partials,
    engagement_value,
    least_platform,
    quality_columns,
    quality_partials,
    roas_columns,
    roas_partials,
)
from spendlens.operators.ranking import rank_by
from spendlens.sources.tables import materialize
from spendlens.operators.reports import (
    weekend_ctr_lift,
    weekend_ctr_lift_sql,
    with_grand_totals,
    with_group_totals,
)

# The projection moves spend away from the platform with the highest CPA,
# split evenly between the other two, at the shares the analysis proposed.
DEFAULT_DONOR = "TikTok"
DEFAULT_RECIPIENTS = {"Facebook": 0.5, "Google": 0.5}
DEFAULT_FRACTIONS = (0.15, 0.20)


def _cost_conversions(sums: Sums) -> list[Column]:
    return [sums("_cost"), sums("_conversions")]


def _platform_sums(platform: str, tag: str) -> list[Column]:
    mine = F.col("platform") == F.lit(platform)
    return [F.sum(F.when(mine, F.col(c))).alias(f"{c}_{tag}") for c in ("_cost", "_conversions")]


def budget_reallocation(
    fact: DataFrame,
    donor: str = DEFAULT_DONOR,
    recipients: Mapping[str, float] | None = None,
    fractions: Sequence[float] = DEFAULT_FRACTIONS,
    sums: Sums = fact_sums,
) -> DataFrame:
    """Projected blended CPA after moving ``fraction`` of the donor's spend to the recipients.

    With ``m = fraction × donor cost``, the donor loses ``m / donor CPA``
    conversions and each recipient gains ``weight × m / recipient CPA``, at
    the CPA observed over the rows passed in. Total spend stays the same. An
    undefined CPA anywhere makes both projected values NULL.

    The fact is read once, into one row per platform; these make a single row
    of sums, which is then expanded to one row per fraction.
    """
    weights = dict(DEFAULT_RECIPIENTS if recipients is None else recipients)
    tags = {name: f"r{i}" for i, name in enumerate(weights)}
    totals = fact.groupBy("platform").agg(*_cost_conversions(sums)).agg(
        F.sum("_cost").alias("_cost"),
        F.sum("_conversions").alias("_conversions"),
        *_platform_sums(donor, "donor"),
        *[c for name, tag in tags.items() for c in _platform_sums(name, tag)],
    )
    moved = F.col("fraction") * F.col("_cost_donor").cast("double")
    projected = F.col("_conversions").cast("double") - safe_div(moved, safe_div("_cost_donor", "_conversions_donor"))
    for name, tag in tags.items():
        gained = F.lit(float(weights[name])) * safe_div(moved, safe_div(f"_cost_{tag}", f"_conversions_{tag}"))
        projected = projected + gained
    expanded = totals.select("*", F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("fraction"))
    return expanded.select(
        "fraction",
        round_half_up(moved, 2).alias("moved_spend"),
        ratio("_cost", "_conversions", 1, 2).alias("current_cpa"),
        round_half_up(projected, 2).alias("projected_conversions"),
        round_half_up(safe_div("_cost", projected), 2).alias("projected_cpa"),
    )


def platform_efficiency_gap(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Per platform: spend share, conversions and their rank, CPA, its rank and gap to the cheapest.

    ``cpa_gap`` is the platform's CPA over the lowest platform CPA, minus 1,
    in percent. Ranks count platforms strictly better; ties share a rank and
    NULL values come last. The ranking windows see one row per platform.
    """
    groups = fact.groupBy("platform").agg(*_cost_conversions(sums)).withColumn("_cpa", cpa_value())
    joined = with_grand_totals(groups, {"_all_cost": F.sum("_cost"), "_min_cpa": F.min("_cpa")})
    everything = Window.partitionBy(F.lit(0))
    return joined.select(
        "platform",
        ratio("_cost", "_all_cost", 100, 4).alias("spend_share"),
        F.col("_conversions").alias("conversions"),
        F.rank().over(everything.orderBy(F.desc_nulls_last("_conversions"))).cast("long").alias("volume_rank"),
        ratio("_cost", "_conversions", 1, 2).alias("blended_cpa"),
        F.rank().over(everything.orderBy(F.asc_nulls_last("_cpa"))).cast("long").alias("cpa_rank"),
        round_half_up((safe_div("_cpa", "_min_cpa") - F.lit(1.0)) * F.lit(100.0), 4).alias("cpa_gap"),
    )


def campaign_outliers(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Campaigns ranked within their platform by spend share minus conversion share.

    The widest positive gap, a campaign taking much more of the platform's
    budget than it returns in conversions, ranks first.
    """
    # One row per campaign, read several times below: computed once into the shared checkpoint folder.
    groups = materialize(fact.groupBy(*CAMPAIGN).agg(*_cost_conversions(sums)))
    joined = with_group_totals(
        groups,
        ["platform"],
        [F.sum("_cost").alias("_platform_cost"), F.sum("_conversions").alias("_platform_conversions")],
    )
    spend_share = safe_div("_cost", "_platform_cost") * F.lit(100.0)
    conversion_share = safe_div("_conversions", "_platform_conversions") * F.lit(100.0)
    shares = joined.select(
        *CAMPAIGN,
        "_cost",
        "_conversions",
        spend_share.alias("_spend_share"),
        conversion_share.alias("_conversion_share"),
        (spend_share - conversion_share).alias("_gap"),
    )
    ranked = rank_by(shares, "_gap", partition_by=["platform"], descending=True, name="outlier_rank", materialize=False)
    return ranked.select(
        *CAMPAIGN,
        ratio("_cost", "_conversions", 1, 2).alias("blended_cpa"),
        round_half_up("_spend_share", 4).alias("spend_share"),
        round_half_up("_conversion_share", 4).alias("conversion_share"),
        round_half_up("_gap", 4).alias("share_gap"),
        "outlier_rank",
    )


def best_campaigns(fact: DataFrame, k: int = 3, sums: Sums = fact_sums) -> DataFrame:
    """The ``k`` campaigns with the lowest blended CPA, with their Google ROAS and quality score.

    Campaigns without a CPA are never chosen; ties go to the lower platform,
    then the lower campaign name.
    """
    groups = (
        fact.groupBy(*CAMPAIGN)
        .agg(*_cost_conversions(sums), least_platform(), *roas_partials(sums), *quality_partials(sums))
        .withColumn("_cpa", cpa_value())
        .where(F.col("_cpa").isNotNull())
    )
    top = groups.orderBy("_cpa", "platform", "campaign_name").limit(k)
    roas = roas_columns()[0]
    quality = quality_columns()[0]
    return top.select(
        *CAMPAIGN,
        ratio("_cost", "_conversions", 1, 2).alias("blended_cpa"),
        roas,
        quality,
    )


def engagement_leaders(fact: DataFrame, k: int = 3, sums: Sums = fact_sums) -> DataFrame:
    """The ``k`` TikTok campaigns with the highest social engagement rate, with their CPA.

    The rate is the ratio of summed interactions to summed impressions over
    rows with all three social counters. Campaigns without a rate are never
    chosen; ties go to the lower campaign name.
    """
    groups = (
        fact.where(F.col("platform") == F.lit("TikTok"))
        .groupBy(*CAMPAIGN)
        .agg(*_cost_conversions(sums), least_platform(), *engagement_partials(sums))
        .withColumn("_rate", engagement_value())
        .where(F.col("_rate").isNotNull())
    )
    top = groups.orderBy(F.desc("_rate"), "campaign_name").limit(k)
    return top.select(
        *CAMPAIGN,
        round_half_up("_rate", 4).alias("tiktok_engagement_rate"),
        ratio("_cost", "_conversions", 1, 2).alias("blended_cpa"),
    )


def weekend_ctr_lift_by_objective(fact: DataFrame, sums: Sums = fact_sums) -> DataFrame:
    """Weekend, weekday and whole-week blended CTR per campaign objective, untagged rows included."""
    return weekend_ctr_lift(fact, ["campaign_objective"], sums)


# Reference statements over the fact as ``unified_ads``, for the default parameters.
_COST = sql.money("cost")


def budget_reallocation_sql(
    donor: str = DEFAULT_DONOR,
    recipients: Mapping[str, float] | None = None,
    fractions: Sequence[float] = DEFAULT_FRACTIONS,
) -> str:
    weights = dict(DEFAULT_RECIPIENTS if recipients is None else recipients)
    names = [donor, *weights]
    sums = ",\n       ".join(
        f"SUM(CAST(CASE WHEN platform = '{p}' THEN cost END AS DECIMAL(28,6))) AS c{i}, "
        f"SUM(CASE WHEN platform = '{p}' THEN conversions END) AS v{i}"
        for i, p in enumerate(names)
    )
    projected = f"(CAST(v AS DOUBLE) - m / NULLIF({sql.d('c0', 'v0')}, 0))"
    for i, name in enumerate(weights, start=1):
        projected = f"({projected} + {float(weights[name])!r} * (m / NULLIF({sql.d(f'c{i}', f'v{i}')}, 0)))"
    values = ", ".join(f"({float(f)!r})" for f in fractions)
    return f"""
SELECT fraction, {sql.r("m", 2)} AS moved_spend, {sql.ratio("c", "v", 1, 2)} AS current_cpa,
       {sql.r("p", 2)} AS projected_conversions, {sql.r(sql.d("c", "p"), 2)} AS projected_cpa
FROM (SELECT *, {projected} AS p
      FROM (SELECT fraction, s.*, fraction * CAST(c0 AS DOUBLE) AS m
            FROM (SELECT {_COST} AS c, SUM(conversions) AS v,
                         {sums}
                  FROM unified_ads) s,
                 (SELECT CAST(f AS DOUBLE) AS fraction FROM (VALUES {values}) AS t(f))))
"""


BUDGET_REALLOCATION_SQL = budget_reallocation_sql()

PLATFORM_EFFICIENCY_GAP_SQL = f"""
SELECT platform, {sql.ratio("c", "SUM(c) OVER ()", 100, 4)} AS spend_share,
       CAST(v AS BIGINT) AS conversions,
       CAST(RANK() OVER (ORDER BY v DESC NULLS LAST) AS BIGINT) AS volume_rank,
       {sql.ratio("c", "v", 1, 2)} AS blended_cpa,
       CAST(RANK() OVER (ORDER BY cpa ASC NULLS LAST) AS BIGINT) AS cpa_rank,
       {sql.r("(cpa / NULLIF(MIN(cpa) OVER (), 0) - 1.0) * 100.0", 4)} AS cpa_gap
FROM (SELECT platform, {_COST} AS c, SUM(conversions) AS v, {sql.d(_COST, "SUM(conversions)")} AS cpa
      FROM unified_ads GROUP BY platform)
"""

CAMPAIGN_OUTLIERS_SQL = f"""
SELECT platform, campaign_name, {sql.ratio("c", "v", 1, 2)} AS blended_cpa,
       {sql.r("ss", 4)} AS spend_share, {sql.r("cs", 4)} AS conversion_share,
       {sql.r("ss - cs", 4)} AS share_gap,
       CAST(RANK() OVER (PARTITION BY platform ORDER BY ss - cs DESC NULLS LAST) AS BIGINT) AS outlier_rank
FROM (SELECT *, {sql.d("c", "SUM(c) OVER (PARTITION BY platform)")} * 100.0 AS ss,
             {sql.d("v", "SUM(v) OVER (PARTITION BY platform)")} * 100.0 AS cs
      FROM (SELECT platform, campaign_name, {_COST} AS c, SUM(conversions) AS v
            FROM unified_ads GROUP BY platform, campaign_name))
"""

BEST_CAMPAIGNS_SQL = f"""
SELECT platform, campaign_name, {sql.r("cpa", 2)} AS blended_cpa, avg_roas, avg_quality_score
FROM (SELECT platform, campaign_name, {sql.d(_COST, "SUM(conversions)")} AS cpa,
             CASE WHEN platform = 'Google' THEN {sql.mean("roas", 2)} END AS avg_roas,
             CASE WHEN platform = 'Google' THEN {sql.mean("quality_score", 0)} END AS avg_quality_score
      FROM unified_ads GROUP BY platform, campaign_name)
WHERE cpa IS NOT NULL
ORDER BY cpa, platform, campaign_name NULLS FIRST
LIMIT 3
"""

_COMPLETE = "likes IS NOT NULL AND shares IS NOT NULL AND comments IS NOT NULL"

ENGAGEMENT_LEADERS_SQL = f"""
SELECT platform, campaign_name, {sql.r("rate", 4)} AS tiktok_engagement_rate,
       {sql.ratio("c", "v", 1, 2)} AS blended_cpa
FROM (SELECT platform, campaign_name, {_COST} AS c, SUM(conversions) AS v,
             {sql.d(f"SUM(CASE WHEN {_COMPLETE} THEN likes + shares + comments END)",
                    f"SUM(CASE WHEN {_COMPLETE} THEN impressions END)")} * 100.0 AS rate
      FROM unified_ads WHERE platform = 'TikTok' GROUP BY platform, campaign_name)
WHERE rate IS NOT NULL
ORDER BY rate DESC, campaign_name NULLS FIRST
LIMIT 3
"""

WEEKEND_CTR_LIFT_BY_OBJECTIVE_SQL = weekend_ctr_lift_sql("campaign_objective")
