"""Budget plans and quarantined rows against hand-worked and brute-force figures."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from spendlens.operators.budgets import plan_campaign_budgets
from spendlens.operators.restatements import campaign_days
from tests.helpers import small_tables

START = dt.date(2025, 1, 1)


def test_plan_buys_the_most_for_the_same_money(spark):
    rng = random.Random(4)
    courses = {}
    for name, rate in (("good", 3.0), ("fair", 1.0), ("poor", 0.3), ("idle", 0.0)):
        courses[name] = [(c, round(rate * c**0.6 * rng.uniform(0.8, 1.2))) for c in (rng.uniform(5, 400) for _ in range(30))]
    rows = [
        dict(date=START + dt.timedelta(days=d), campaign_id=name, adgroup_id="1", cost=c, conversions=v)
        for name, course in courses.items()
        for d, (c, v) in enumerate(course)
    ]
    plan = {r.campaign_id: r for r in plan_campaign_budgets(campaign_days(small_tables(spark, tiktok=rows))).collect()}

    def likelihood(b):
        return sum(v * math.log(c**b / sum(x**b for x, _ in course)) for course in courses.values() for c, v in course)

    [b] = {r.elasticity for r in plan.values()}
    assert 0.5 < b < 0.7 and likelihood(b) >= max(likelihood(b - 1e-3), likelihood(b + 1e-3))
    assert sum(r.planned_spend for r in plan.values()) == pytest.approx(sum(r.current_spend for r in plan.values()))
    assert all(0.8 - 1e-9 <= r.planned_spend / r.current_spend <= 1.2 + 1e-9 for r in plan.values())
    assert plan["idle"].planned_spend == pytest.approx(0.8 * plan["idle"].current_spend)

    def brought(spends):
        return sum(r.current_conversions * (s / r.current_spend) ** b for r, s in zip(plan.values(), spends))

    best = [r.planned_spend for r in plan.values()]
    assert sum(r.expected_conversions for r in plan.values()) == pytest.approx(brought(best))
    # Moving money between any two budgets within their limits never brings more.
    for i, giver in enumerate(plan.values()):
        for j, taker in enumerate(plan.values()):
            moved = np.array(best)
            moved[i] -= 1
            moved[j] += 1
            if i != j and moved[i] >= 0.8 * giver.current_spend and moved[j] <= 1.2 * taker.current_spend:
                assert brought(moved) < brought(best)


def test_money_left_over_goes_to_campaigns_without_conversions(spark):
    rows = [dict(date=START, campaign_id=n, ad_group_id="1", cost=c, conversions=v) for n, c, v in (("a", 10.0, 5), ("b", 60.0, 0), ("c", 30.0, None), ("d", 0.0, 9))]
    found = {r.campaign_id: r for r in plan_campaign_budgets(campaign_days(small_tables(spark, google=rows))).collect()}
    assert {n: round(r.planned_spend, 6) for n, r in found.items()} == {"a": 12.0, "b": round(60 * 88 / 90, 6), "c": round(30 * 88 / 90, 6)}
    assert found["a"].elasticity == 0.1
    assert plan_campaign_budgets(campaign_days(small_tables(spark))).count() == 0
