"""The fact build on small made-up feeds: renames, derived rates, padding and tagging."""

from __future__ import annotations

import datetime as dt

from spendlens.operators.unify import unified_ads
from spendlens.sources.schemas import FACT_SCHEMA
from tests.helpers import small_tables

DAY = dt.date(2025, 1, 4)  # a Saturday


def _tables(spark):
    return small_tables(
        spark,
        facebook=[
            dict(date=DAY, campaign_id="1", campaign_name="Brand", ad_set_id="a", ad_set_name="A",
                 impressions=1000, clicks=0, spend=12.5, conversions=0, video_views=10, reach=800),
            dict(date=DAY, campaign_id="1", campaign_name=None, ad_set_id="a", impressions=0, clicks=0, spend=0.3),
        ],
        google=[
            dict(date=DAY, campaign_id="2", campaign_name="brand", ad_group_id="g", impressions=400, clicks=8,
                 cost=0.29, conversions=40, conversion_value=1.0, ctr=0.5, avg_cpc=0.123456, quality_score=7),
            dict(date=DAY, campaign_id="2", campaign_name="Brand ", ad_group_id="g", impressions=10, clicks=20,
                 cost=1.0, conversions=1, avg_cpc=None),
        ],
        tiktok=[
            dict(date=DAY, campaign_id="3", campaign_name="Brand", adgroup_id="t", impressions=200, clicks=3,
                 cost=3.0, conversions=1, video_views=50, video_watch_100=5, likes=1, shares=1, comments=None),
            dict(date=DAY, campaign_id="3", campaign_name="Brand", adgroup_id="t", impressions=200, clicks=3,
                 cost=3.0, conversions=1, video_views=0, video_watch_100=0, likes=2, shares=2, comments=4),
        ],
        objectives=[
            dict(campaign_name="Brand", campaign_objective="Awareness", funnel_stage="top"),
            dict(campaign_name="Brand", campaign_objective="Traffic", funnel_stage=None),
            dict(campaign_name=None, campaign_objective="Conversion", funnel_stage="bottom"),
        ],
    )


def test_schema_and_order(spark):
    fact = unified_ads(_tables(spark))
    assert [(f.name, f.dataType) for f in fact.schema.fields] == [(f.name, f.dataType) for f in FACT_SCHEMA.fields]


def test_fan_out_and_exact_name_match(spark):
    rows = unified_ads(_tables(spark)).collect()
    by_platform = {}
    for r in rows:
        by_platform.setdefault(r.platform, []).append(r)
    # Two lookup entries for "Brand" double the matching rows; the NULL name keeps one untagged row.
    assert len(by_platform["Facebook"]) == 3
    assert sorted((r.campaign_objective or "") for r in by_platform["Facebook"]) == ["", "Awareness", "Traffic"]
    # "brand" and "Brand " differ from "Brand" by case and space, so they stay untagged.
    assert all(r.campaign_objective is None for r in by_platform["Google"])
    assert len(by_platform["TikTok"]) == 4


def test_derived_rates(spark):
    rows = unified_ads(_tables(spark)).where("campaign_objective = 'Awareness' OR campaign_objective IS NULL").collect()
    fb = next(r for r in rows if r.platform == "Facebook" and r.campaign_name == "Brand")
    assert (fb.day_of_week, fb.day_of_week_num) == ("Saturday", 7)
    assert fb.ctr == 0.0 and fb.avg_cpc is None and fb.cvr is None and fb.cpa is None
    assert fb.cpm == 12.5 and fb.video_view_rate == 1.0 and fb.reach == 800
    assert fb.roas is None and fb.likes is None
    g = next(r for r in rows if r.platform == "Google" and r.campaign_name == "brand")
    # Google keeps its own CPC, rounded, and recomputes the CTR in percent.
    assert g.avg_cpc == 0.1235 and g.ctr == 2.0 and g.cvr == 500.0
    assert g.cpa == 0.0073  # 0.29 / 40 = 0.00725 rounds half away from zero
    assert g.roas == 3.4483 and g.quality_score == 7 and g.video_views is None
    g_null = next(r for r in rows if r.platform == "Google" and r.campaign_name == "Brand ")
    assert g_null.avg_cpc is None
    tt = sorted((r for r in rows if r.platform == "TikTok"), key=lambda r: r.video_views)
    assert tt[0].video_completion_rate is None and tt[0].social_engagement_rate == 4.0
    assert tt[1].video_completion_rate == 10.0 and tt[1].social_engagement_rate is None


def test_broadcast_and_shuffle_joins_agree(spark):
    tables = _tables(spark)
    answers, threshold = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for size, join in ((threshold, "BroadcastHashJoin"), ("-1", "SortMergeJoin")):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
        try:
            fact = unified_ads(tables)
            answers.append(sorted(map(tuple, fact.collect()), key=repr))
            assert join in fact._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert answers[0] == answers[1]


def test_grain_duplicates_tell_copies_from_restatements(spark):
    from spendlens.operators.audits import grain_duplicates

    base = dict(date=DAY, campaign_id="9", campaign_name="X", ad_set_id="s", impressions=5, clicks=1, spend=1.0)
    tables = small_tables(
        spark,
        facebook=[
            base, base,  # delivered twice, exactly alike
            {**base, "ad_set_id": "t"}, {**base, "ad_set_id": "t", "conversions": 2},  # restated
            {**base, "ad_set_id": "u", "reach": None}, {**base, "ad_set_id": "u", "frequency": None},  # NULLs alike
            {**base, "ad_set_id": "v"},  # delivered once
        ],
    )
    got = {r.ad_group_id: (r.rows, r.exact_copies) for r in grain_duplicates(tables).collect()}
    assert got == {"s": (2, True), "t": (2, False), "u": (2, True)}
