"""Campaign reports on small made-up feeds, against hand-worked figures, and the plan behind sums per campaign."""

from __future__ import annotations

import datetime as dt

from spendlens.operators import campaigns, measures
from spendlens.operators.unify import unified_ads, unified_rows
from tests.helpers import bag, small_tables

DAY = dt.date(2025, 1, 6)  # a Monday


def _later(days: int) -> dt.date:
    return DAY + dt.timedelta(days=days)


def test_pacing_counts_idle_days(spark):
    spends = {0: 30.0, 1: 10.0, 3: 60.0}
    tables = small_tables(spark, facebook=[dict(date=_later(d), campaign_name="A", spend=s) for d, s in spends.items()])
    rows = campaigns.daily_pacing_by_campaign(unified_ads(tables)).orderBy("date").collect()
    assert [tuple(r)[3:] for r in rows] == [(30.0, 30.0, 30.0, 25.0, 5.0), (10.0, 40.0, 40.0, 50.0, -10.0), (60.0, 100.0, 100.0, 100.0, 0.0)]


def test_search_share_weighs_available_impressions(spark):
    google = [
        dict(date=DAY, campaign_name="A", impressions=100, search_impression_share=0.5, quality_score=7),
        dict(date=_later(6), campaign_name="A", impressions=300, search_impression_share=1.0, quality_score=8),
        dict(date=_later(7), campaign_name="A", impressions=10, search_impression_share=0.0),
        dict(date=_later(7), campaign_name="B", impressions=10),
    ]
    rows = campaigns.search_impression_share_by_campaign(small_tables(spark, google=google).google).orderBy("week_start").collect()
    # 400 received of 200 + 300 available.
    assert [tuple(r) for r in rows] == [("A", DAY, 0.8, 7.5), ("A", _later(7), None, None)]


def test_ad_groups_without_conversions_are_priced_at_the_platform_rate(spark):
    rows = [("idle", 20.0, 0), ("idle", 0.0, 0), ("good", 60.0, 8), ("unknown", 5.0, None)]
    tables = small_tables(spark, tiktok=[dict(date=_later(i), campaign_id="1", adgroup_id=g, cost=c, conversions=v, clicks=3) for i, (g, c, v) in enumerate(rows)])
    found = campaigns.wasted_spend_by_ad_group(unified_rows(tables)).collect()
    # 20 * 8 / 85 = 1.88.
    assert [tuple(r) for r in found] == [("TikTok", "1", "idle", 20.0, 6, 1, 1.88)]


def test_rows_are_summed_before_the_lookup_join(spark):
    tables = small_tables(
        spark,
        google=[dict(date=DAY, campaign_name=n, cost=c, conversions=1, conversion_value=2 * c, quality_score=q) for n, c, q in [("A", 1.0, 5), ("A", 3.0, 8), (None, 2.0, None)]],
        objectives=[dict(campaign_name="A", campaign_objective="Traffic"), dict(campaign_name="A", campaign_objective="Awareness")],
    )
    fact, sums = unified_ads(tables), measures.tagged_sums(unified_rows(tables), tables.objectives)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (measures.kpi_summary, measures.roas_label, measures.quality_score_label, measures.tiktok_engagement):
            by = ["platform", "campaign_name"]
            summed = report(sums, by, sums=measures.presummed)
            assert bag(summed.collect()) == bag(report(fact, by).collect())
            plan = summed._jdf.queryExecution().executedPlan().toString()
            assert "HashAggregate" in plan[plan.index("SortMergeJoin") : plan.index("Union")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
