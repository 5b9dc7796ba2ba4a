"""The shared filters: NULL handling, inclusive bounds, and pushdown into the feed scans."""

from __future__ import annotations

from spendlens.operators.filters import FilterSelection, apply_filters, filter_objective, filter_platform
from spendlens.plans.catalog import fact_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_keeps_untagged_rows_and_a_list_drops_them(spark, data_dir):
    fact = fact_of(spark, f"{data_dir}/odd")
    total = fact.count()
    untagged = fact.where("campaign_objective IS NULL").count()
    assert untagged > 0
    assert filter_objective(fact, "All").count() == total
    kept = filter_objective(fact, ["Awareness", "Traffic", "Conversion", "Engagement"])
    assert kept.where("campaign_objective IS NULL").count() == 0
    assert kept.count() == total - untagged


def test_filters_combine_with_and_in_any_order(spark, data_dir):
    fact = fact_of(spark, f"{data_dir}/odd")
    selection = FilterSelection("2025-02-01", "2025-02-28", ["Google"], ["Conversion"], "All")
    together = apply_filters(fact, selection).count()
    chained = filter_objective(filter_platform(fact, ["Google"]), ["Conversion"]).where(
        "date BETWEEN DATE'2025-02-01' AND DATE'2025-02-28'"
    )
    assert together == chained.count()
    edges = apply_filters(fact, FilterSelection("2025-02-01", "2025-02-01")).select("date").distinct().collect()
    assert [r.date.isoformat() for r in edges] == ["2025-02-01"]


def test_date_filter_reaches_the_feed_scans(spark, data_dir):
    fact = fact_of(spark, f"{data_dir}/sf0.001")
    plan = _plan(apply_filters(fact, FilterSelection("2025-02-01", "2025-02-28")))
    assert plan.count("PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-02-01)") == 3


def test_platform_filter_prunes_union_branches(spark, data_dir):
    fact = fact_of(spark, f"{data_dir}/sf0.001")
    plan = _plan(filter_platform(fact, ["Google"]))
    assert "google_ads" in plan
    assert "facebook_ads" not in plan and "tiktok_ads" not in plan


def test_reports_read_only_the_columns_they_need(spark, data_dir):
    from spendlens.operators.reports import daily_spend_trend

    plan = _plan(daily_spend_trend(fact_of(spark, f"{data_dir}/sf0.001")))
    scans = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert scans and all("impressions" not in line for line in scans if "campaign_objectives" not in line)
