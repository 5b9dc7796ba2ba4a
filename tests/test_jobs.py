"""Stored-table jobs: full refresh, refresh of a range of days, lookup load, validation, sheets."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spendlens.operators.unify import unified_ads
from spendlens.plans import jobs
from spendlens.sources.tables import AdTables, load_tables, read_fact
from tests.helpers import bag, small_tables


def test_build_is_a_full_refresh(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    first = jobs.build_unified_ads(spark, tables, scratch).count()
    second = jobs.build_unified_ads(spark, tables, scratch).count()
    assert first == second == unified_ads(load_tables(spark, tables)).count()


def test_failed_build_leaves_the_stored_fact(spark, scratch):
    days = [dict(date=dt.date(2025, 1, d), campaign_name="c", impressions=d) for d in (1, 2)] + [dict(impressions=7)]
    jobs.build_unified_ads(spark, small_tables(spark, facebook=days), scratch)
    before = bag(read_fact(spark, scratch).collect())
    broken = small_tables(spark, facebook=days, google=[dict(date=dt.date(2025, 1, 3), impressions=5)])
    # A made-up fault in one row of the second feed, after rows of the first may have been written.
    google = broken.google.withColumn("clicks", F.when(F.col("impressions") == 5, F.raise_error(F.lit("bad row")).cast("bigint")))
    with pytest.raises(Exception, match="bad row"):
        jobs.build_unified_ads(spark, replace(broken, google=google), scratch)
    assert len(before) == 3 and bag(read_fact(spark, scratch).collect()) == before


def test_full_refresh_drops_days_that_left_the_feeds(spark, scratch):
    day = dt.date(2025, 1, 1)
    jobs.build_unified_ads(spark, small_tables(spark, tiktok=[dict(date=day), dict(date=day + dt.timedelta(days=1)), dict()]), scratch)
    assert [r.date for r in jobs.build_unified_ads(spark, small_tables(spark, tiktok=[dict(date=day)]), scratch).collect()] == [day]
    assert jobs.build_unified_ads(spark, small_tables(spark), scratch).count() == 0
    assert jobs.build_unified_ads(spark, small_tables(spark), f"{scratch}-new").count() == 0


def test_refresh_replaces_only_the_range(spark, data_dir, scratch):
    tables = load_tables(spark, f"{data_dir}/odd")
    jobs.build_unified_ads(spark, tables, scratch)
    # The current feeds restate every conversion count of late March (made-up change for the test).
    late = (F.col("date") >= F.lit("2025-03-22").cast("date")) & (F.col("date") <= F.lit("2025-03-31").cast("date"))
    restated = AdTables(
        facebook=tables.facebook.withColumn("conversions", F.when(late, F.col("conversions") + 1).otherwise(F.col("conversions"))),
        google=tables.google.withColumn("conversions", F.when(late, F.col("conversions") + 1).otherwise(F.col("conversions"))),
        tiktok=tables.tiktok.where(~late | (F.col("impressions") > 0)),
        objectives=tables.objectives,
    )
    # One day of the range disappears from every feed; its stored rows must go too.
    gone = F.col("date") != F.lit("2025-03-25").cast("date")
    restated = AdTables(
        facebook=restated.facebook.where(gone),
        google=restated.google.where(gone),
        tiktok=restated.tiktok.where(gone),
        objectives=tables.objectives,
    )
    stored = jobs.refresh_unified_ads_dates(spark, restated, scratch, "2025-03-22", "2025-03-31")
    inside = "date BETWEEN DATE'2025-03-22' AND DATE'2025-03-31'"
    assert bag(stored.where(inside).collect()) == bag(unified_ads(restated).where(inside).collect())
    assert stored.where("date = DATE'2025-03-25'").count() == 0
    assert bag(stored.where(f"NOT ({inside})").collect()) == bag(unified_ads(tables).where(f"NOT ({inside})").collect())
    once = bag(stored.collect())
    again = jobs.refresh_unified_ads_dates(spark, restated, scratch, dt.date(2025, 3, 22), dt.date(2025, 3, 31))
    assert bag(again.collect()) == once


def test_lookup_load_keeps_rows_unchanged(spark, data_dir, scratch):
    rows = load_tables(spark, f"{data_dir}/odd").objectives
    stored = jobs.load_campaign_objectives(spark, rows, scratch)
    stored = jobs.load_campaign_objectives(spark, rows, scratch)
    assert bag(stored.collect()) == bag(rows.collect())


def test_validation_gives_all_four_reports_and_names_untagged_campaigns(spark, scratch):
    day = dt.date(2025, 1, 6)
    tables = small_tables(
        spark,
        facebook=[dict(date=day, campaign_name="Tagged", spend=3.0, impressions=10, conversions=2)] * 2,
        tiktok=[dict(date=day + dt.timedelta(days=i), campaign_name="Forgotten", cost=1.5, impressions=5, conversions=i) for i in range(2)],
        objectives=[dict(campaign_name="Tagged", campaign_objective="Traffic", funnel_stage="mid")],
    )
    jobs.build_unified_ads(spark, tables, scratch)
    rows = jobs.validate_unified_ads(spark, scratch).collect()
    of = lambda report, *columns: [tuple(r[c] for c in columns) for r in rows if r.report == report]
    assert sorted(of("rows_by_platform", "platform", "rows")) == [("Facebook", 2), ("TikTok", 2)]
    assert sorted(of("platform_totals", "platform", "total_cost", "total_impressions", "total_conversions", "blended_cpa")) == [
        ("Facebook", 6.0, 20, 4, 1.5), ("TikTok", 3.0, 10, 1, 3.0),
    ]
    assert sorted(of("date_coverage", "platform", "first_date", "last_date", "active_days")) == [
        ("Facebook", day, day, 1), ("TikTok", day, day + dt.timedelta(days=1), 2),
    ]
    assert sorted(of("objective_coverage", "campaign_name", "campaign_objective", "rows")) == [("Forgotten", None, 2), ("Tagged", "Traffic", 2)]


def test_reconciliation_of_a_stored_fact_equals_the_derived_one(spark, data_dir, scratch):
    from spendlens.operators import audits

    tables = load_tables(spark, f"{data_dir}/odd")
    stored = jobs.build_unified_ads(spark, tables, scratch)
    assert bag(audits.feed_fact_reconciliation(tables, stored).collect()) == bag(
        audits.feed_fact_reconciliation(tables).collect()
    )


def test_dashboard_refresh_writes_every_sheet(spark, data_dir, scratch):
    fact = jobs.build_unified_ads(spark, f"{data_dir}/sf0.001", f"{scratch}/fact")
    context = jobs.DashboardContext(jobs.FilterSelection("2025-01-01", "2025-01-31", ["Google", "TikTok"]), "Traffic")
    sheets = {r.sheet: r.rows for r in jobs.dashboard_refresh(spark, fact, context, f"{scratch}/sheets").collect()}
    assert len(sheets) == 13
    assert sheets["budget_allocation"] == 2 and sheets["ctr_by_day_of_week"] == 7 and sheets["kpi_scorecard"] == 7


def test_sheets_from_partial_sums_equal_sheets_from_the_fact(spark, data_dir, scratch):
    from spendlens.operators.filters import FilterSelection
    from spendlens.operators.measures import presummed

    fact = jobs.build_unified_ads(spark, f"{data_dir}/odd", f"{scratch}/fact")
    context = jobs.DashboardContext(FilterSelection("2025-01-10", "2025-03-20", "All", ["Awareness", "Traffic"]), "All")
    direct = jobs.dashboard_sheets(fact, context)
    cube = jobs.sheet_cube(fact, context.selection)
    summed = jobs.dashboard_sheets(cube, context, presummed)
    for name, sheet in direct.items():
        assert bag(summed[name].collect()) == bag(sheet.collect()), name
