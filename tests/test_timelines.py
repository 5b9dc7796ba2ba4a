"""Flights, cost shifts, intervals and counts of campaigns against hand-worked and brute-force figures."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from spendlens.operators import timelines
from spendlens.operators.restatements import campaign_days
from spendlens.operators.unify import unified_rows
from spendlens.plans import jobs
from spendlens.sources.tables import load_tables
from tests.helpers import bag, small_tables

START = dt.date(2025, 1, 1)


def google(day: int, **values):
    return dict(date=START + dt.timedelta(days=day), campaign_id="1", ad_group_id="2") | values


def test_a_day_without_delivery_ends_a_flight(spark):
    rows = [google(d, impressions=5, cost=1.5, conversions=d % 2) for d in (0, 1, 3, 6)]
    rows += [google(2, impressions=0, cost=9.0), google(3, impressions=5, cost=1.5, conversions=1), google(6, ad_group_id="3", cost=0.25)]
    rows += [google(1, campaign_id="idle", impressions=None, cost=3.0)]
    day = [START + dt.timedelta(days=d) for d in range(7)]
    found = timelines.campaign_flights(campaign_days(small_tables(spark, google=rows)))
    assert bag(found.collect()) == bag(
        [("Google", "1", day[0], day[1], None, 3.0, 3.0), ("Google", "1", day[3], day[3], 1, 1.5, 1.5), ("Google", "1", day[6], day[6], 2, 1.75, None)]
    )


def split_by_definition(days: list[tuple]) -> list[int]:
    """Places where a run of (cost, conversions) is split, straight from the definition."""

    def fit(part):
        cost, won = sum(c for c, _ in part), sum(v for _, v in part)
        return won * math.log(won / cost) if won else 0.0

    gains = [2 * (fit(days[:i]) + fit(days[i:]) - fit(days)) for i in range(1, len(days))]
    if not gains:
        return []
    at = 1 + gains.index(max(gains))
    rates = sorted(sum(v for _, v in part) / sum(c for c, _ in part) for part in (days[:at], days[at:]))
    if max(gains) < 20 or rates[1] < 1.25 * rates[0]:
        return []
    return [*split_by_definition(days[:at]), at, *[at + i for i in split_by_definition(days[at:])]]


def test_planted_shifts_are_found_and_steady_campaigns_stay_clean(spark):
    rng = random.Random(2)
    rates = {"steady": [0.5] * 60, "dearer": [0.5] * 25 + [0.2] * 35, "twice": [0.1] * 20 + [0.4] * 20 + [0.1] * 20, "none": [0.0] * 60}
    courses = {name: [(50 + rng.randrange(200) / 4, sum(rng.random() < r / 2 for _ in range(100))) for r in rate] for name, rate in rates.items()}
    rows = [google(d, campaign_id=name, cost=c, conversions=v) for name, course in courses.items() for d, (c, v) in enumerate(course)]
    rows += [google(70, campaign_id="steady", cost=0.0, conversions=500), google(71, campaign_id="steady")]
    found = timelines.cpa_change_points(campaign_days(small_tables(spark, google=rows))).collect()
    places = {name: sorted((r.change_date - START).days for r in found if r.campaign_id == name) for name in rates}
    assert places == {name: split_by_definition(course) for name, course in courses.items()}
    assert not places["steady"] and not places["none"] and len(places["dearer"]) == 1 and len(places["twice"]) == 2
    [shift] = [r for r in found if r.campaign_id == "dearer"]
    before = courses["dearer"][: places["dearer"][0]]
    assert shift.cpa_before == pytest.approx(sum(c for c, _ in before) / sum(v for _, v in before), abs=0.005) and shift.cpa_after > shift.cpa_before


def test_intervals_enclose_the_resamples_as_said(spark):
    courses = {"a": [(3.0, 1), (2.0, 0), (9.5, 4), (1.0, 2), (7.0, 1)], "b": [(5.0, 0), (4.0, 1), (0.0, 0)], "c": [(2.5, 1)], "d": [(1.0, None)], "e": [(None, 3)]}
    rows = [google(d, campaign_id=name, cost=c, conversions=v) for name, course in courses.items() for d, (c, v) in enumerate(course)]
    days = campaign_days(small_tables(spark, google=rows))
    found = {r.campaign_id: r for r in timelines.cpa_intervals_by_campaign(days).collect()}
    assert set(found) == set("abcd") and (found["a"].days, found["a"].blended_cpa) == (5, 2.81) and found["d"].blended_cpa is None
    for name, r in found.items():
        course = [(c or 0, v or 0) for c, v in courses[name]]
        sums = [tuple(map(sum, zip(*drawn))) for drawn in itertools.product(course, repeat=len(course))]
        cpas = np.array([c / v if v else math.inf for c, v in sums])
        low, high = (math.inf if x is None else x for x in (r.cpa_low, r.cpa_high))
        assert np.mean(cpas < low) <= 0.045 and np.mean(cpas > high) <= 0.045
        assert np.mean(cpas <= low) >= 0.005 and np.mean(cpas >= high) >= 0.005
    assert bag(timelines.cpa_intervals_by_campaign(days.repartition(3)).collect()) == bag(found.values())


def test_counts_of_any_range_come_from_daily_sketches(spark, data_dir, scratch):
    tables = load_tables(spark, f"{data_dir}/odd")
    days = unified_rows(tables).select("platform", "date", "campaign_name", "ad_group_id").distinct().collect()
    found = jobs.store_count_sketches(spark, tables, scratch).collect()
    assert {(r.platform, r.date) for r in found} == {(r.platform, r.date) for r in days} and len(found) == len({(r.platform, r.date) for r in days})
    for r in found:
        inside = [d for d in days if d.platform == r.platform and 0 <= (r.date - d.date).days < 30]
        assert r.campaigns_approx == pytest.approx(len({d.campaign_name for d in inside} - {None}), rel=0.05)
        assert r.ad_groups_approx == pytest.approx(len({d.ad_group_id for d in inside}), rel=0.05)
