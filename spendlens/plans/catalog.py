"""Ready-made queries over a directory of input tables.

Every function takes a ``SparkSession`` and a directory holding
``facebook_ads``, ``google_ads``, ``tiktok_ads`` and ``campaign_objectives``
as Parquet tables, builds the fact lazily from them and returns the
answer as a DataFrame. Nothing is collected: the caller decides whether to
show, store or count the result. Jobs that store tables write under a fresh
folder of the session's shared checkpoint folder.

The parameters of the filtered views are those of the dashboard's example
selections; the operator functions in ``spendlens.operators`` take any.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions import sqltext as sql
from spendlens.operators import audits, budgets, campaigns, distributions, insights, measures, quarantine, reports, tagging, timelines
from spendlens.operators.filters import (
    FilterSelection,
    apply_filters as _apply_filters,
    filter_date_range as _filter_date_range,
    filter_funnel_stage as _filter_funnel_stage,
    filter_objective as _filter_objective,
    filter_platform as _filter_platform,
    selection_sql,
)
from spendlens.operators.measures import presummed
from spendlens.operators.restatements import RESOLVED_ADS_SQL, campaign_days, latest_deliveries
from spendlens.operators.unify import UNIFIED_ADS_SQL, unified_ads, unified_rows
from spendlens.plans import daily_sums, jobs
from spendlens.sources.tables import load_tables, new_run_dir, scan_campaign_objectives, table_path
from spendlens.streaming import feeds as streams
from spendlens.streaming import resolved


def fact_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact over the four tables of ``tables_dir``, as a lazy plan."""
    return unified_ads(load_tables(spark, tables_dir))


def campaign_sums(
    spark: SparkSession, tables_dir: str, by: Sequence[str] = ("platform",), selection: FilterSelection = FilterSelection()
) -> DataFrame:
    """Sums of the fact rows that ``selection`` keeps, per ``by``, campaign name and tags, as a lazy plan.

    Days and platforms are filtered before summing, tags after the lookup join. Reports read the
    sums with ``presummed`` and give the same figures as on the fact.
    """
    tables = load_tables(spark, tables_dir)
    rows = _apply_filters(unified_rows(tables), replace(selection, objectives="All", stages="All"))
    tags = FilterSelection(objectives=selection.objectives, stages=selection.stages)
    return _apply_filters(measures.tagged_sums(rows, tables.objectives, by), tags)


# Validation reports and merge audits.


def rows_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.rows_by_platform(campaign_sums(spark, tables_dir), sums=presummed)


ROWS_BY_PLATFORM_SQL = sql.with_fact(UNIFIED_ADS_SQL, audits.ROWS_BY_PLATFORM_SQL)


def platform_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.platform_totals(campaign_sums(spark, tables_dir), sums=presummed)


PLATFORM_TOTALS_SQL = sql.with_fact(UNIFIED_ADS_SQL, audits.PLATFORM_TOTALS_SQL)


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.date_coverage(unified_rows(load_tables(spark, tables_dir)))


DATE_COVERAGE_SQL = sql.with_fact(UNIFIED_ADS_SQL, audits.DATE_COVERAGE_SQL)


def objective_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.objective_coverage(campaign_sums(spark, tables_dir), sums=presummed)


OBJECTIVE_COVERAGE_SQL = sql.with_fact(UNIFIED_ADS_SQL, audits.OBJECTIVE_COVERAGE_SQL)


def unmapped_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return audits.unmapped_campaigns(unified_rows(tables), tables.objectives)


UNMAPPED_CAMPAIGNS_SQL = sql.with_fact(UNIFIED_ADS_SQL, audits.UNMAPPED_CAMPAIGNS_SQL)


def suggest_campaign_objectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return tagging.suggest_campaign_objectives(unified_rows(tables), tables.objectives)


SUGGEST_CAMPAIGN_OBJECTIVES_SQL = sql.with_fact(UNIFIED_ADS_SQL, tagging.SUGGEST_CAMPAIGN_OBJECTIVES_SQL)


def grain_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.grain_duplicates(load_tables(spark, tables_dir))


GRAIN_DUPLICATES_SQL = audits.GRAIN_DUPLICATES_SQL


def lookup_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.lookup_duplicate_names(load_tables(spark, tables_dir).objectives)


LOOKUP_DUPLICATE_NAMES_SQL = audits.LOOKUP_DUPLICATE_NAMES_SQL


def feed_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.feed_fact_reconciliation(load_tables(spark, tables_dir))


FEED_FACT_RECONCILIATION_SQL = sql.with_fact(UNIFIED_ADS_SQL, audits.FEED_FACT_RECONCILIATION_SQL)


def campaign_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.campaign_name_drift(load_tables(spark, tables_dir))


CAMPAIGN_NAME_DRIFT_SQL = audits.CAMPAIGN_NAME_DRIFT_SQL


def approx_campaign_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.approx_campaign_count(unified_rows(load_tables(spark, tables_dir)))


# KPI cards and blended measures.


def kpi_total_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_total_spend(campaign_sums(spark, tables_dir), sums=presummed)


KPI_TOTAL_SPEND_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.KPI_TOTAL_SPEND_SQL)


def kpi_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_impressions(campaign_sums(spark, tables_dir), sums=presummed)


KPI_IMPRESSIONS_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.KPI_IMPRESSIONS_SQL)


def kpi_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_conversions(campaign_sums(spark, tables_dir), sums=presummed)


KPI_CONVERSIONS_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.KPI_CONVERSIONS_SQL)


def blended_cpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.blended_cpa(campaign_sums(spark, tables_dir), sums=presummed)


BLENDED_CPA_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.BLENDED_CPA_SQL)


def blended_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.blended_ctr(campaign_sums(spark, tables_dir), sums=presummed)


BLENDED_CTR_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.BLENDED_CTR_SQL)


def blended_cvr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.blended_cvr(campaign_sums(spark, tables_dir), sums=presummed)


BLENDED_CVR_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.BLENDED_CVR_SQL)


def blended_cpc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.blended_cpc(campaign_sums(spark, tables_dir), sums=presummed)


BLENDED_CPC_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.BLENDED_CPC_SQL)


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_summary(campaign_sums(spark, tables_dir), sums=presummed)


KPI_SUMMARY_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.KPI_SUMMARY_SQL)


def objective_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.objective_scorecard(campaign_sums(spark, tables_dir), "Conversion", sums=presummed)


OBJECTIVE_SCORECARD_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.OBJECTIVE_SCORECARD_SQL)


def roas_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.roas_label(campaign_sums(spark, tables_dir), sums=presummed)


ROAS_LABEL_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.ROAS_LABEL_SQL)


def quality_score_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.quality_score_label(campaign_sums(spark, tables_dir), sums=presummed)


QUALITY_SCORE_LABEL_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.QUALITY_SCORE_LABEL_SQL)


def tiktok_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.tiktok_engagement(campaign_sums(spark, tables_dir), sums=presummed)


TIKTOK_ENGAGEMENT_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.TIKTOK_ENGAGEMENT_SQL)


# Headline figures at other grains.


def kpi_summary_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_summary(campaign_sums(spark, tables_dir), ["platform"], presummed)


KPI_SUMMARY_BY_PLATFORM_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.kpi_summary_sql(["platform"]))


def kpi_summary_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_summary(campaign_sums(spark, tables_dir), ["platform", "campaign_name"], presummed)


KPI_SUMMARY_BY_CAMPAIGN_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.kpi_summary_sql(["platform", "campaign_name"]))


def kpi_summary_by_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_summary(campaign_sums(spark, tables_dir), ["campaign_objective"], presummed)


KPI_SUMMARY_BY_OBJECTIVE_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.kpi_summary_sql(["campaign_objective"]))


def kpi_summary_by_funnel_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_summary(campaign_sums(spark, tables_dir), ["funnel_stage"], presummed)


KPI_SUMMARY_BY_FUNNEL_STAGE_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.kpi_summary_sql(["funnel_stage"]))


def kpi_summary_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_report(campaign_sums(spark, tables_dir, ["date"]), ["date"], ["date"], presummed)


KPI_SUMMARY_BY_DATE_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.kpi_summary_sql(["date"], ["date"]))


def kpi_summary_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_summary(campaign_sums(spark, tables_dir, ["day_of_week_num", "day_of_week"]), ["day_of_week_num", "day_of_week"], presummed)


KPI_SUMMARY_BY_DAY_OF_WEEK_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.kpi_summary_sql(["day_of_week_num", "day_of_week"]))


def kpi_summary_by_platform_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_summary(campaign_sums(spark, tables_dir), ["platform", "campaign_objective", "funnel_stage"], presummed)


KPI_SUMMARY_BY_PLATFORM_OBJECTIVE_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.kpi_summary_sql(["platform", "campaign_objective", "funnel_stage"]))


def daily_kpi_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_report(campaign_sums(spark, tables_dir, ["date", "platform"]), ["date", "platform"], ["date", "platform"], presummed)


DAILY_KPI_BY_PLATFORM_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.kpi_summary_sql(["date", "platform"], ["date", "platform"]))


def daily_kpi_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_summary(campaign_sums(spark, tables_dir, ["date", "platform"]), ["date", "platform", "campaign_name"], presummed)


DAILY_KPI_BY_CAMPAIGN_SQL = sql.with_fact(UNIFIED_ADS_SQL, measures.kpi_summary_sql(["date", "platform", "campaign_name"]))


# Dashboard sheets.


def daily_spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_spend_trend(campaign_sums(spark, tables_dir, ["date", "platform"]), presummed)


DAILY_SPEND_TREND_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.DAILY_SPEND_TREND_SQL)


def campaign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campaign_summary(campaign_sums(spark, tables_dir), sums=presummed)


CAMPAIGN_SUMMARY_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.CAMPAIGN_SUMMARY_SQL)


def budget_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.budget_allocation(campaign_sums(spark, tables_dir), sums=presummed)


BUDGET_ALLOCATION_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.BUDGET_ALLOCATION_SQL)


def objective_spend_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.objective_spend_allocation(campaign_sums(spark, tables_dir), sums=presummed)


OBJECTIVE_SPEND_ALLOCATION_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.OBJECTIVE_SPEND_ALLOCATION_SQL)


def cpa_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cpa_by_platform(campaign_sums(spark, tables_dir), sums=presummed)


CPA_BY_PLATFORM_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.CPA_BY_PLATFORM_SQL)


def blended_cpm_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.blended_cpm_by_platform(campaign_sums(spark, tables_dir), sums=presummed)


BLENDED_CPM_BY_PLATFORM_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.BLENDED_CPM_BY_PLATFORM_SQL)


def video_view_rate_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.video_view_rate_by_platform(campaign_sums(spark, tables_dir), presummed)


VIDEO_VIEW_RATE_BY_PLATFORM_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.VIDEO_VIEW_RATE_BY_PLATFORM_SQL)


def campaign_cpa_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campaign_cpa_ranking(campaign_sums(spark, tables_dir), sums=presummed)


CAMPAIGN_CPA_RANKING_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.CAMPAIGN_CPA_RANKING_SQL)


def ctr_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ctr_by_day_of_week(campaign_sums(spark, tables_dir, ["day_of_week_num", "day_of_week"]), presummed)


CTR_BY_DAY_OF_WEEK_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.CTR_BY_DAY_OF_WEEK_SQL)


def ctr_by_day_of_week_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ctr_by_day_of_week_by_platform(campaign_sums(spark, tables_dir, ["platform", "day_of_week_num", "day_of_week"]), presummed)


CTR_BY_DAY_OF_WEEK_BY_PLATFORM_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.CTR_BY_DAY_OF_WEEK_BY_PLATFORM_SQL)


def video_completion_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.video_completion_by_campaign(campaign_sums(spark, tables_dir), sums=presummed)


VIDEO_COMPLETION_BY_CAMPAIGN_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.VIDEO_COMPLETION_BY_CAMPAIGN_SQL)


# Findings.


def weekend_ctr_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekend_ctr_lift(campaign_sums(spark, tables_dir, ["platform", "day_of_week_num"]), sums=presummed)


WEEKEND_CTR_LIFT_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.WEEKEND_CTR_LIFT_SQL)


def weekend_ctr_lift_by_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.weekend_ctr_lift_by_objective(campaign_sums(spark, tables_dir, ["day_of_week_num"]), presummed)


WEEKEND_CTR_LIFT_BY_OBJECTIVE_SQL = sql.with_fact(UNIFIED_ADS_SQL, insights.WEEKEND_CTR_LIFT_BY_OBJECTIVE_SQL)


def budget_reallocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.budget_reallocation(campaign_sums(spark, tables_dir), sums=presummed)


BUDGET_REALLOCATION_SQL = sql.with_fact(UNIFIED_ADS_SQL, insights.BUDGET_REALLOCATION_SQL)


def platform_efficiency_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.platform_efficiency_gap(campaign_sums(spark, tables_dir), sums=presummed)


PLATFORM_EFFICIENCY_GAP_SQL = sql.with_fact(UNIFIED_ADS_SQL, insights.PLATFORM_EFFICIENCY_GAP_SQL)


def campaign_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.campaign_outliers(campaign_sums(spark, tables_dir), sums=presummed)


CAMPAIGN_OUTLIERS_SQL = sql.with_fact(UNIFIED_ADS_SQL, insights.CAMPAIGN_OUTLIERS_SQL)


def best_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.best_campaigns(campaign_sums(spark, tables_dir), k=3, sums=presummed)


BEST_CAMPAIGNS_SQL = sql.with_fact(UNIFIED_ADS_SQL, insights.BEST_CAMPAIGNS_SQL)


def engagement_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.engagement_leaders(campaign_sums(spark, tables_dir), k=3, sums=presummed)


ENGAGEMENT_LEADERS_SQL = sql.with_fact(UNIFIED_ADS_SQL, insights.ENGAGEMENT_LEADERS_SQL)


# Budget decisions per campaign.


def daily_pacing_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.daily_pacing_by_campaign(campaign_sums(spark, tables_dir, ["date", "platform"]), presummed)


DAILY_PACING_BY_CAMPAIGN_SQL = sql.with_fact(UNIFIED_ADS_SQL, campaigns.DAILY_PACING_BY_CAMPAIGN_SQL)


def search_impression_share_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.search_impression_share_by_campaign(load_tables(spark, tables_dir).google)


SEARCH_IMPRESSION_SHARE_BY_CAMPAIGN_SQL = campaigns.SEARCH_IMPRESSION_SHARE_BY_CAMPAIGN_SQL


def reach_frequency_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.reach_frequency_by_campaign(load_tables(spark, tables_dir).facebook)


REACH_FREQUENCY_BY_CAMPAIGN_SQL = campaigns.REACH_FREQUENCY_BY_CAMPAIGN_SQL


def marginal_conversions_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.marginal_conversions_by_campaign(unified_rows(load_tables(spark, tables_dir)))


MARGINAL_CONVERSIONS_BY_CAMPAIGN_SQL = campaigns.MARGINAL_CONVERSIONS_BY_CAMPAIGN_SQL


def wasted_spend_by_ad_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.wasted_spend_by_ad_group(unified_rows(load_tables(spark, tables_dir)))


WASTED_SPEND_BY_AD_GROUP_SQL = campaigns.WASTED_SPEND_BY_AD_GROUP_SQL


# Courses and distributions, over resolved rows: one per ad group and day.


def campaign_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.campaign_flights(campaign_days(load_tables(spark, tables_dir)))


CAMPAIGN_FLIGHTS_SQL = sql.with_fact(UNIFIED_ADS_SQL, timelines.CAMPAIGN_FLIGHTS_SQL)


def cpa_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.cpa_change_points(campaign_days(load_tables(spark, tables_dir)))


def cpa_intervals_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.cpa_intervals_by_campaign(campaign_days(load_tables(spark, tables_dir)))


def efficiency_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.efficiency_change_drivers(campaign_days(load_tables(spark, tables_dir)))


EFFICIENCY_CHANGE_DRIVERS_SQL = sql.with_fact(UNIFIED_ADS_SQL, timelines.EFFICIENCY_CHANGE_DRIVERS_SQL)


def spend_weighted_cpa_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.spend_weighted_cpa_percentiles(latest_deliveries(unified_rows(load_tables(spark, tables_dir))))


SPEND_WEIGHTED_CPA_PERCENTILES_SQL = sql.with_fact(UNIFIED_ADS_SQL, distributions.SPEND_WEIGHTED_CPA_PERCENTILES_SQL)


def plan_campaign_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return budgets.plan_campaign_budgets(campaign_days(load_tables(spark, tables_dir)))


def campaign_count_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.store_count_sketches(spark, tables_dir, new_run_dir(spark, "count_sketches"))


# Filters and filtered sheets.

FEBRUARY = ("2025-02-01", "2025-02-28")
APPLY_FILTERS_SELECTION = FilterSelection("2025-01-15", "2025-03-15", "All", ["Awareness", "Engagement"], ["top", "mid"])
FILTERED_KPI_SUMMARY_SELECTION = FilterSelection(*FEBRUARY, "All", "All", ["top", "mid"])
FILTERED_BUDGET_ALLOCATION_SELECTION = FilterSelection("2025-01-01", "2025-03-31", "All", ["Conversion"], "All")
FILTERED_CAMPAIGN_CPA_RANKING_SELECTION = FilterSelection("2025-03-01", "2025-03-31", ["TikTok"], "All", "All")
FILTERED_CTR_BY_DAY_OF_WEEK_SELECTION = FilterSelection("2025-01-01", "2025-03-31", "All", ["Awareness"], "All")
FILTERED_DAILY_SPEND_TREND_SELECTION = FilterSelection("2025-01-01", "2025-03-31", ["Facebook", "Google"], "All", ["bottom"])
FILTERED_OBJECTIVE_SCORECARD_SELECTION = FilterSelection("2025-01-01", "2025-03-31", ["Google"], "All", "All")


def _filtered_sql(selection: FilterSelection, query_sql: str) -> str:
    """``query_sql`` over the fact rows ``selection`` keeps."""
    kept = f"SELECT * FROM ({UNIFIED_ADS_SQL}) WHERE {selection_sql(selection)}"
    return sql.with_fact(kept, query_sql)



def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filter_date_range(fact_of(spark, tables_dir), *FEBRUARY)


FILTER_DATE_RANGE_SQL = sql.with_fact(UNIFIED_ADS_SQL, f"SELECT * FROM unified_ads WHERE date BETWEEN DATE '{FEBRUARY[0]}' AND DATE '{FEBRUARY[1]}'")


def filter_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filter_platform(fact_of(spark, tables_dir), ["Google", "TikTok"])


FILTER_PLATFORM_SQL = sql.with_fact(UNIFIED_ADS_SQL, "SELECT * FROM unified_ads WHERE platform IN ('Google', 'TikTok')")


def filter_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filter_objective(fact_of(spark, tables_dir), ["Conversion"])


FILTER_OBJECTIVE_SQL = sql.with_fact(UNIFIED_ADS_SQL, "SELECT * FROM unified_ads WHERE campaign_objective IN ('Conversion')")


def filter_funnel_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _filter_funnel_stage(fact_of(spark, tables_dir), ["top", "mid"])


FILTER_FUNNEL_STAGE_SQL = sql.with_fact(UNIFIED_ADS_SQL, "SELECT * FROM unified_ads WHERE funnel_stage IN ('top', 'mid')")


def apply_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _apply_filters(fact_of(spark, tables_dir), APPLY_FILTERS_SELECTION)


APPLY_FILTERS_SQL = _filtered_sql(APPLY_FILTERS_SELECTION, "SELECT * FROM unified_ads")


def filtered_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.kpi_summary(campaign_sums(spark, tables_dir, ["platform"], FILTERED_KPI_SUMMARY_SELECTION), sums=presummed)


FILTERED_KPI_SUMMARY_SQL = _filtered_sql(FILTERED_KPI_SUMMARY_SELECTION, measures.KPI_SUMMARY_SQL)


def filtered_budget_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.budget_allocation(campaign_sums(spark, tables_dir, ["platform"], FILTERED_BUDGET_ALLOCATION_SELECTION), sums=presummed)


FILTERED_BUDGET_ALLOCATION_SQL = _filtered_sql(FILTERED_BUDGET_ALLOCATION_SELECTION, reports.BUDGET_ALLOCATION_SQL)


def filtered_campaign_cpa_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campaign_cpa_ranking(campaign_sums(spark, tables_dir, ["platform"], FILTERED_CAMPAIGN_CPA_RANKING_SELECTION), sums=presummed)


FILTERED_CAMPAIGN_CPA_RANKING_SQL = _filtered_sql(FILTERED_CAMPAIGN_CPA_RANKING_SELECTION, reports.CAMPAIGN_CPA_RANKING_SQL)


def filtered_ctr_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ctr_by_day_of_week(campaign_sums(spark, tables_dir, ["day_of_week_num", "day_of_week"], FILTERED_CTR_BY_DAY_OF_WEEK_SELECTION), sums=presummed)


FILTERED_CTR_BY_DAY_OF_WEEK_SQL = _filtered_sql(FILTERED_CTR_BY_DAY_OF_WEEK_SELECTION, reports.CTR_BY_DAY_OF_WEEK_SQL)


def filtered_daily_spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_spend_trend(campaign_sums(spark, tables_dir, ["date", "platform"], FILTERED_DAILY_SPEND_TREND_SELECTION), sums=presummed)


FILTERED_DAILY_SPEND_TREND_SQL = _filtered_sql(FILTERED_DAILY_SPEND_TREND_SELECTION, reports.DAILY_SPEND_TREND_SQL)


def filtered_objective_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.objective_scorecard(
        campaign_sums(spark, tables_dir, ["platform"], FILTERED_OBJECTIVE_SCORECARD_SELECTION), "Traffic", sums=presummed
    )


FILTERED_OBJECTIVE_SCORECARD_SQL = _filtered_sql(FILTERED_OBJECTIVE_SCORECARD_SELECTION, reports.objective_scorecard_sql("Traffic"))


# Per-row columns of the fact: the grain of a row and one derived value.

ROW_GRAIN = ["date", "platform", "campaign_id", "ad_group_id"]


def _row_column(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return fact_of(spark, tables_dir).select(*ROW_GRAIN, column)


def _row_column_sql(column: str) -> str:
    return sql.with_fact(UNIFIED_ADS_SQL, f"SELECT {', '.join(ROW_GRAIN)}, {column} FROM unified_ads")


def day_of_week_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "day_of_week")


DAY_OF_WEEK_PER_ROW_SQL = _row_column_sql("day_of_week")


def day_of_week_num_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "day_of_week_num")


DAY_OF_WEEK_NUM_PER_ROW_SQL = _row_column_sql("day_of_week_num")


def ctr_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "ctr")


CTR_PER_ROW_SQL = _row_column_sql("ctr")


def avg_cpc_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "avg_cpc")


AVG_CPC_PER_ROW_SQL = _row_column_sql("avg_cpc")


def cvr_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "cvr")


CVR_PER_ROW_SQL = _row_column_sql("cvr")


def cpa_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "cpa")


CPA_PER_ROW_SQL = _row_column_sql("cpa")


def cpm_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "cpm")


CPM_PER_ROW_SQL = _row_column_sql("cpm")


def video_view_rate_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "video_view_rate")


VIDEO_VIEW_RATE_PER_ROW_SQL = _row_column_sql("video_view_rate")


def roas_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "roas")


ROAS_PER_ROW_SQL = _row_column_sql("roas")


def video_completion_rate_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "video_completion_rate")


VIDEO_COMPLETION_RATE_PER_ROW_SQL = _row_column_sql("video_completion_rate")


def social_engagement_rate_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_column(spark, tables_dir, "social_engagement_rate")


SOCIAL_ENGAGEMENT_RATE_PER_ROW_SQL = _row_column_sql("social_engagement_rate")


# Stored-table jobs. Each run writes under a fresh folder of the shared folder.


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.quarantine_feed_rows(spark, tables_dir, new_run_dir(spark, "quarantine"))


QUARANTINE_FEED_ROWS_SQL = quarantine.QUARANTINE_FEED_ROWS_SQL


def build_unified_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.build_unified_ads(spark, tables_dir, new_run_dir(spark, "unified_ads"))


BUILD_UNIFIED_ADS_SQL = sql.with_fact(UNIFIED_ADS_SQL, "SELECT * FROM unified_ads")


def refresh_unified_ads_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_run_dir(spark, "unified_ads")
    jobs.build_unified_ads(spark, tables_dir, target)
    return jobs.refresh_unified_ads_dates(spark, tables_dir, target, "2025-03-22", "2025-03-31")


REFRESH_UNIFIED_ADS_DATES_SQL = sql.with_fact(UNIFIED_ADS_SQL, "SELECT * FROM unified_ads")


def load_campaign_objectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = scan_campaign_objectives(spark, table_path(tables_dir, "campaign_objectives"))
    return jobs.load_campaign_objectives(spark, rows, new_run_dir(spark, "campaign_objectives"))


LOAD_CAMPAIGN_OBJECTIVES_SQL = "SELECT campaign_name, campaign_objective, funnel_stage FROM campaign_objectives"


def resolve_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.resolve_restatements(spark, tables_dir, new_run_dir(spark, "resolved_ads"))


RESOLVE_RESTATEMENTS_SQL = sql.with_fact(UNIFIED_ADS_SQL, RESOLVED_ADS_SQL)


def incremental_dashboard_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sums.refresh_daily_sums(spark, tables_dir, new_run_dir(spark, "daily_sums"))


INCREMENTAL_DASHBOARD_SUMS_SQL = sql.with_fact(UNIFIED_ADS_SQL, daily_sums.DAILY_SUMS_SQL)


def validate_unified_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_run_dir(spark, "unified_ads")
    jobs.build_unified_ads(spark, tables_dir, target)
    return jobs.validate_unified_ads(spark, target)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    context = jobs.DashboardContext(
        FilterSelection("2025-01-01", "2025-03-31", "All", "All", "All"), "Conversion"
    )
    return jobs.dashboard_refresh(spark, fact_of(spark, tables_dir), context, new_run_dir(spark, "dashboard"))


# Streaming jobs over the feed files of ``tables_dir``.


def _stream_inputs(spark: SparkSession, tables_dir: str):
    objectives = scan_campaign_objectives(spark, table_path(tables_dir, "campaign_objectives"))
    return streams.feed_folders_of(spark, tables_dir), objectives


def stream_unified_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds, objectives = _stream_inputs(spark, tables_dir)
    run = new_run_dir(spark, "stream_unified_ads")
    return streams.stream_unified_ads(spark, feeds, objectives, f"{run}/fact", f"{run}/checkpoint")


STREAM_UNIFIED_ADS_SQL = sql.with_fact(UNIFIED_ADS_SQL, "SELECT * FROM unified_ads")


def publish_streamed_unified_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds, objectives = _stream_inputs(spark, tables_dir)
    run = new_run_dir(spark, "publish_unified_ads")
    streams.stream_unified_ads(spark, feeds, objectives, f"{run}/streamed", f"{run}/checkpoint")
    return jobs.publish_streamed_fact(spark, f"{run}/streamed", f"{run}/published")


PUBLISH_STREAMED_UNIFIED_ADS_SQL = sql.with_fact(UNIFIED_ADS_SQL, "SELECT * FROM unified_ads")


def stream_resolved_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds, objectives = _stream_inputs(spark, tables_dir)
    run = new_run_dir(spark, "stream_resolved_fact")
    return resolved.stream_resolved_fact(spark, feeds, objectives, f"{run}/fact", f"{run}/checkpoint")


STREAM_RESOLVED_FACT_SQL = RESOLVE_RESTATEMENTS_SQL


def stream_daily_spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds, objectives = _stream_inputs(spark, tables_dir)
    run = new_run_dir(spark, "stream_daily_spend_trend")
    return streams.stream_daily_spend_trend(spark, feeds, objectives, f"{run}/totals", f"{run}/checkpoint")


STREAM_DAILY_SPEND_TREND_SQL = sql.with_fact(UNIFIED_ADS_SQL, reports.DAILY_SPEND_TREND_SQL)


def stream_platform_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds, objectives = _stream_inputs(spark, tables_dir)
    run = new_run_dir(spark, "stream_platform_totals")
    return streams.stream_platform_totals(spark, feeds, objectives, f"{run}/totals", f"{run}/checkpoint")


STREAM_PLATFORM_TOTALS_SQL = sql.with_fact(UNIFIED_ADS_SQL, audits.PLATFORM_TOTALS_SQL)
