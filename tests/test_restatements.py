"""One row per ad group and day, tags for untagged names, and sums redone for changed days only."""

from __future__ import annotations

import datetime as dt
import glob
import re
from dataclasses import replace

from spendlens.operators.restatements import DERIVED, campaign_days, latest_deliveries, resolved_ads
from spendlens.operators.tagging import suggest_campaign_objectives
from spendlens.operators.unify import unified_rows
from tests.helpers import bag, small_tables

DAY = dt.date(2025, 3, 1)


def delivery(**values):
    return dict(date=DAY, campaign_id="1", ad_set_id="2", campaign_name="c") | values


def test_the_delivery_with_most_conversions_stays_whole(spark):
    tables = small_tables(
        spark,
        facebook=[
            delivery(conversions=None, spend=99.0, clicks=9),
            delivery(conversions=3, spend=1.0, clicks=None, impressions=5),
            delivery(conversions=3, spend=2.0, clicks=None, impressions=5),
            delivery(conversions=2, spend=50.0, clicks=7, impressions=900),
            delivery(ad_set_id=None, spend=4.0),
            delivery(ad_set_id=None, spend=4.0),
        ],
        objectives=[
            dict(campaign_name="c", campaign_objective="Traffic", funnel_stage="top"),
            dict(campaign_name="c", campaign_objective="Traffic", funnel_stage="mid"),
            dict(campaign_name="c", campaign_objective=None, funnel_stage=None),
        ],
    )
    rows = resolved_ads(tables).collect()
    assert sorted(((r.ad_group_id or "", r.conversions, r.cost, r.clicks, r.impressions) for r in rows), key=str) == [("", None, 4.0, None, None), ("2", 3, 2.0, None, 5)]
    assert {(r.campaign_objective, r.funnel_stage) for r in rows} == {("Traffic", None)}
    again = replace(tables, facebook=tables.facebook.union(tables.facebook))
    assert bag(resolved_ads(again).collect()) == bag(rows)


def test_names_are_matched_by_case_spaces_and_former_names(spark):
    tables = small_tables(
        spark,
        google=[dict(campaign_id="1", campaign_name="SPRING", cost=1.25), dict(campaign_id="1", campaign_name="SPRING", cost=2.0)]
        + [dict(campaign_id="2", campaign_name=n, cost=3.0) for n in ("Sale_v2", "Sale", None)]
        + [dict(campaign_id="3", campaign_name="New")],
        tiktok=[dict(campaign_id="2", campaign_name="Other", cost=1.0)],
        objectives=[
            dict(campaign_name="spring ", campaign_objective="Traffic", funnel_stage="top"),
            dict(campaign_name="Spring", campaign_objective="Awareness", funnel_stage="top"),
            dict(campaign_name="Sale", campaign_objective="Conversion"),
            dict(campaign_name=None, campaign_objective="Engagement"),
        ],
    )
    found = suggest_campaign_objectives(unified_rows(tables), tables.objectives)
    assert bag(found.collect()) == bag(
        [
            ("Google", "SPRING", 2, 3.25, 2, None, "top"),
            ("Google", "Sale_v2", 1, 3.0, 1, "Conversion", None),
            ("Google", "New", 1, None, 0, None, None),
            ("TikTok", "Other", 1, 1.0, 0, None, None),
        ]
    )


def test_only_columns_that_follow_from_no_others_are_shuffled(spark, capsys):
    counts = dict(impressions=900, clicks=7, conversions=2, video_views=40)
    tables = small_tables(
        spark,
        facebook=[delivery(spend=5.5, reach=300, frequency=3.0, **counts)],
        google=[dict(date=DAY, campaign_id="1", ad_group_id="2", cost=5.5, avg_cpc=0.12345, conversion_value=9.0, **counts)],
        tiktok=[dict(date=DAY, campaign_id="1", adgroup_id="2", cost=5.5, video_watch_100=3, likes=1, shares=2, comments=3, **counts)],
    )
    rows = latest_deliveries(unified_rows(tables))
    assert bag(rows.collect()) == bag(unified_rows(tables).collect())
    rows.explain("formatted")
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any(set(re.findall(r"(\w+)#", columns)) & set(DERIVED) for columns in shuffled)


def test_days_of_campaigns_take_one_shuffle(spark, capsys):
    campaign_days(small_tables(spark, facebook=[delivery(spend=1.0)])).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
