"""Platform cost and video reports on small made-up feeds, checked against hand-worked figures."""

from __future__ import annotations

import datetime as dt

from spendlens.operators.reports import blended_cpm_by_platform, video_view_rate_by_platform
from spendlens.operators.unify import unified_ads
from tests.helpers import small_tables

DAY = dt.date(2025, 2, 3)


def _fact(spark):
    return unified_ads(
        small_tables(
            spark,
            facebook=[
                dict(date=DAY, campaign_name="A", impressions=3000, spend=4.5, video_views=30),
                dict(date=DAY, campaign_name="A", impressions=1000, spend=0.5, video_views=None),
            ],
            google=[
                dict(date=DAY, campaign_name="B", impressions=0, cost=2.0),
                dict(date=DAY, campaign_name="B", impressions=0, cost=1.0),
            ],
            tiktok=[
                dict(date=DAY, campaign_name="C", impressions=7, cost=0.01, video_views=1),
                dict(date=DAY, campaign_name="C", impressions=None, cost=None, video_views=2),
            ],
        )
    )


def test_blended_cpm_is_a_ratio_of_sums(spark):
    rows = {r.platform: r for r in blended_cpm_by_platform(_fact(spark)).collect()}
    # 5.00 over 4000 impressions, times 1000; the mean of the row CPMs would be 1.0.
    assert (rows["Facebook"].total_cost, rows["Facebook"].impressions, rows["Facebook"].blended_cpm) == (5.0, 4000, 1.25)
    # Spend without impressions has no CPM.
    assert rows["Google"].total_cost == 3.0 and rows["Google"].blended_cpm is None
    # 0.01 / 7 * 1000 = 1.428571... rounds to 4 places; the NULL row adds nothing.
    assert rows["TikTok"].blended_cpm == 1.4286 and rows["TikTok"].impressions == 7


def test_video_view_rate_counts_only_reporting_rows(spark):
    result = video_view_rate_by_platform(_fact(spark))
    assert [r.platform for r in result.collect()] == ["Facebook", "Google", "TikTok"]
    rows = {r.platform: r for r in result.collect()}
    # The Facebook row without video views keeps its impressions out of the rate: 30 / 3000.
    assert (rows["Facebook"].video_views, rows["Facebook"].video_impressions) == (30, 3000)
    assert rows["Facebook"].blended_video_view_rate == 1.0
    assert rows["Google"].video_views is None and rows["Google"].blended_video_view_rate is None
    # The TikTok row with views but no impressions counts its views, not its impressions.
    assert rows["TikTok"].blended_video_view_rate == round(3 / 7 * 100, 4)
