"""Findings on small made-up facts, checked against hand-worked numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendlens.operators.audits import approx_campaign_count
from spendlens.operators.insights import (
    best_campaigns,
    budget_reallocation,
    campaign_outliers,
    engagement_leaders,
    platform_efficiency_gap,
)
from spendlens.operators.unify import unified_ads
from spendlens.plans.catalog import fact_of
from tests.helpers import small_tables

DAY = dt.date(2025, 1, 6)


def _fact(spark):
    def fb(name, spend, conv):
        return dict(date=DAY, campaign_id=name, campaign_name=name, ad_set_id="a", impressions=100, clicks=10,
                    spend=spend, conversions=conv)

    def g(name, cost, conv, roas_value=None, qs=None):
        return dict(date=DAY, campaign_id=name, campaign_name=name, ad_group_id="g", impressions=100, clicks=10,
                    cost=cost, conversions=conv, conversion_value=roas_value, quality_score=qs)

    def t(name, cost, conv, likes):
        return dict(date=DAY, campaign_id=name, campaign_name=name, adgroup_id="t", impressions=100, clicks=10,
                    cost=cost, conversions=conv, likes=likes, shares=0, comments=0)

    return unified_ads(
        small_tables(
            spark,
            facebook=[fb("F1", 40.0, 8), fb("F2", 60.0, 2)],
            google=[g("G1", 50.0, 10, 500.0, 9), g("G1", 50.0, 10, 100.0, 8), g("G2", 10.0, 0)],
            tiktok=[t("T1", 100.0, 10, 5), t("T2", 100.0, 5, 9), t(None, 10.0, 1, 9)],
        )
    )


def test_budget_reallocation_by_hand(spark):
    rows = {r.fraction: r for r in budget_reallocation(_fact(spark), fractions=[0.0, 0.1]).collect()}
    # C = 420, V = 46; TikTok CPA 210/16, Facebook 100/10, Google 110/20.
    assert rows[0.0].current_cpa == round(420 / 46, 2) and rows[0.0].projected_cpa == rows[0.0].current_cpa
    m = 0.1 * 210
    projected = 46 - m / (210 / 16) + 0.5 * m / 10 + 0.5 * m / 5.5
    assert rows[0.1].moved_spend == 21.0
    assert rows[0.1].projected_conversions == round(projected, 2)
    assert rows[0.1].projected_cpa == round(420 / projected, 2)


def test_platform_efficiency_gap_by_hand(spark):
    rows = {r.platform: r for r in platform_efficiency_gap(_fact(spark)).collect()}
    assert rows["Google"].cpa_rank == 1 and rows["Google"].cpa_gap == 0.0
    assert rows["Facebook"].cpa_gap == round((10 / 5.5 - 1) * 100, 4)
    assert [rows[p].volume_rank for p in ("Google", "TikTok", "Facebook")] == [1, 2, 3]
    assert round(sum(r.spend_share for r in rows.values()), 2) == 100.0


def test_campaign_outliers_rank_within_platform(spark):
    rows = {(r.platform, r.campaign_name): r for r in campaign_outliers(_fact(spark)).collect()}
    # Facebook: F2 takes 60% of spend and 20% of conversions.
    assert rows[("Facebook", "F2")].share_gap == 40.0 and rows[("Facebook", "F2")].outlier_rank == 1
    assert rows[("Facebook", "F1")].outlier_rank == 2
    assert rows[("Google", "G2")].outlier_rank == 1
    # TikTok gaps: T2 +16.37, the unnamed campaign -1.49, T1 -14.88.
    assert [rows[("TikTok", n)].outlier_rank for n in ("T2", None, "T1")] == [1, 2, 3]


def test_best_campaigns_skip_undefined_cpa_and_carry_google_tooltips(spark):
    rows = best_campaigns(_fact(spark), k=3).collect()
    assert [(r.platform, r.campaign_name) for r in rows] == [("Facebook", "F1"), ("Google", "G1"), ("TikTok", None)]
    g1 = rows[1]
    assert (g1.avg_roas, g1.avg_quality_score) == (6.0, 9.0)  # mean of 10.0 and 2.0; 8.5 rounds up
    assert rows[0].avg_roas is None


def test_engagement_leaders_break_ties_by_name(spark):
    rows = engagement_leaders(_fact(spark), k=2).collect()
    assert [(r.campaign_name, r.tiktok_engagement_rate) for r in rows] == [(None, 9.0), ("T2", 9.0)]


def test_approx_counts_within_five_percent(spark, data_dir):
    fact = fact_of(spark, f"{data_dir}/odd")
    counts = fact.groupBy("platform").agg(
        F.count_distinct("campaign_name").alias("c"), F.count_distinct("ad_group_id").alias("g")
    )
    exact = {r.platform: (r.c, r.g) for r in counts.collect()}
    for r in approx_campaign_count(fact).collect():
        c, g = exact[r.platform]
        assert abs(r.campaigns_approx - c) <= 0.05 * c
        assert abs(r.ad_groups_approx - g) <= 0.05 * g


def test_tooltips_test_the_least_platform_of_a_group(spark):
    from pyspark.sql import functions as F

    from spendlens.operators.measures import quality_score_label, roas_label, tiktok_engagement

    fact = _fact(spark).withColumn(
        "group", F.when(F.col("platform") == "Facebook", F.lit("with_facebook")).otherwise(F.lit("google_tiktok"))
    )
    mixed = fact.withColumn("group", F.when(F.col("campaign_name") == "F1", F.lit("google_tiktok")).otherwise(F.col("group")))
    roas = {r.group: r for r in roas_label(fact, ["group"]).collect()}
    # Google and TikTok rows together pass the Google test; a Facebook group passes neither.
    assert roas["google_tiktok"].avg_roas == 6.0 and roas["google_tiktok"].roas_label == "ROAS: 6x"
    assert (roas["with_facebook"].avg_roas, roas["with_facebook"].roas_label) == (None, "")
    quality = {r.group: r for r in quality_score_label(mixed, ["group"]).collect()}
    assert quality["google_tiktok"].quality_score_label == ""
    engagement = {r.group: r for r in tiktok_engagement(fact, ["group"]).collect()}
    assert engagement["google_tiktok"].tiktok_engagement_rate is None
