"""Reports on the course of each campaign: its flights, lasting shifts of its costs, and how sure they are.

All take the resolved sums per platform, campaign id and date (``campaign_days``). A campaign's days are at
most as many as the calendar has, so they fit one task whatever the number of feed rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import sqltext as sql
from spendlens.functions.metrics import money_total, ratio, round_half_up
from spendlens.operators.restatements import CAMPAIGN_DAYS_SQL
from spendlens.sources.tables import materialize

CAMPAIGN = ["platform", "campaign_id"]
#: Resamples behind each interval: enough that chance moves its ends by a quarter of a percent of them.
RESAMPLES = 4000


def campaign_flights(days: DataFrame) -> DataFrame:
    """The unbroken runs of days on which each campaign had impressions, with the pause before each."""
    in_order = Window.partitionBy(*CAMPAIGN).orderBy("date")
    active = days.where(F.col("impressions") > 0)
    # Within a run, the date and the row number grow alike.
    flights = (
        active.withColumn("run", F.date_sub("date", F.row_number().over(in_order)))
        .groupBy(*CAMPAIGN, "run")
        .agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("cost").alias("cost"), F.sum("conversions").alias("conversions")
        )
    )
    before = F.lag("last_date").over(Window.partitionBy(*CAMPAIGN).orderBy("first_date"))
    return flights.select(
        *CAMPAIGN,
        "first_date",
        "last_date",
        (F.datediff("first_date", before) - 1).cast("long").alias("pause_days"),
        money_total("cost").alias("total_cost"),
        ratio("cost", "conversions", 1, 2).alias("blended_cpa"),
    )


def _courses(days: DataFrame) -> DataFrame:
    """One row per campaign with its days in order; money in millionths, so that tasks add it up exactly."""
    day = F.struct("date", (F.coalesce("cost", F.lit(0)) * 1_000_000).cast("long").alias("cost"), F.coalesce("conversions", F.lit(0)).alias("conversions"))
    return days.groupBy(*CAMPAIGN).agg(F.sort_array(F.collect_list(day)).alias("course"))


def _over_courses(days: DataFrame, rows_of: Callable, columns: str) -> DataFrame:
    """Apply ``rows_of(campaign, dates, costs, conversions)``, which lists result rows, to each campaign."""
    names = [*CAMPAIGN, *[c.split()[0] for c in columns.split(", ")]]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for *campaign, course in batch.itertuples(index=False):
                costs, conversions = (np.array([day[c] for day in course], np.int64) for c in ("cost", "conversions"))
                out += [(*campaign, *row) for row in rows_of(campaign, [day["date"] for day in course], costs, conversions)]
            yield pd.DataFrame(out, columns=names)

    return _courses(days).mapInPandas(each, f"platform string, campaign_id string, {columns}")


def _fit(costs: np.ndarray, conversions: np.ndarray) -> np.ndarray:
    """How well one rate of conversions explains a run of days (a log-likelihood)."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(conversions > 0, conversions * np.log(conversions / (costs / 1e6)), 0.0)


def find_shifts(costs: np.ndarray, conversions: np.ndarray, min_gain: float, min_ratio: float) -> list[int]:
    """Where runs of days with different rates begin, found by splitting at the best place again and again."""
    spent, won = (np.concatenate([[0], np.cumsum(x)]) for x in (costs, conversions))
    found, runs = [], [(0, len(costs))]
    while runs:
        first, end = runs.pop()
        if end - first < 2:
            continue
        at = np.arange(first + 1, end)
        left, right = (spent[at] - spent[first], won[at] - won[first]), (spent[end] - spent[at], won[end] - won[at])
        gains = 2 * (_fit(*left) + _fit(*right) - _fit(spent[end] - spent[first], won[end] - won[first]))
        best = int(np.argmax(gains))
        low, high = sorted(side[1][best] / side[0][best] for side in (left, right))
        if gains[best] >= min_gain and high >= min_ratio * low:
            found.append(first + 1 + best)
            runs += [(first, first + 1 + best), (first + 1 + best, end)]
    return sorted(found)


def cpa_change_points(days: DataFrame, min_gain: float = 20, min_ratio: float = 1.25) -> DataFrame:
    """The days from which on a campaign's cost per conversion was another, with the cost before and after.

    A run of days is split where two rates explain its conversions best, if that gains at least ``min_gain``
    in twice the log-likelihood and the rates differ by ``min_ratio``. Campaigns without a shift are absent.
    """

    def shifts(_, dates: list, costs: np.ndarray, conversions: np.ndarray) -> list[tuple]:
        at = find_shifts(costs, conversions, min_gain, min_ratio)
        runs = [(costs[a:b].sum() / 1e6, conversions[a:b].sum()) for a, b in zip([0, *at], [*at, len(costs)])]
        return [(dates[i], *before, *after) for i, before, after in zip(at, runs, runs[1:])]

    found = _over_courses(days.where("cost > 0"), shifts, "change_date date, cost_before double, won_before long, cost_after double, won_after long")
    cpas = [ratio(f"cost_{side}", f"won_{side}", 1, 2).alias(f"cpa_{side}") for side in ("before", "after")]
    return found.select(*CAMPAIGN, "change_date", *cpas)


def resampled_range(costs: np.ndarray, conversions: np.ndarray, seed: int, outside: float) -> tuple[float, float]:
    """The range of cost per conversion over resampled days, with a share of ``outside`` left out at each end."""
    draws, values = np.random.default_rng(seed), []
    # Many days are drawn in blocks, so that a long course needs no more memory than a short one.
    for block in np.array_split(np.arange(RESAMPLES), max(1, RESAMPLES * len(costs) >> 20)):
        drawn = draws.integers(0, len(costs), (len(block), len(costs)))
        spent, won = costs[drawn].sum(axis=1) / 1e6, conversions[drawn].sum(axis=1)
        values.append(np.where(won > 0, spent / np.maximum(won, 1), np.inf))
    ordered = np.sort(np.concatenate(values))
    left_out = math.ceil(outside * RESAMPLES)
    return float(ordered[left_out - 1]), float(ordered[-left_out])


def cpa_intervals_by_campaign(days: DataFrame) -> DataFrame:
    """Each campaign's blended cost per conversion with the range that 95 % of its resampled courses fall in.

    A resample draws as many days as the campaign has, with repeats. Draws are seeded by the campaign,
    so reruns agree. An end without conversions is NULL, for infinite.
    """

    def interval(campaign: list, _, costs: np.ndarray, conversions: np.ndarray) -> list[tuple]:
        if not costs.sum() > 0:
            return []
        seed = int.from_bytes(blake2b("\n".join(map(str, campaign)).encode(), digest_size=8).digest(), "big")
        ends = [x if math.isfinite(x) else None for x in resampled_range(costs, conversions, seed, 0.025)]
        return [(len(costs), costs.sum() / 1e6, conversions.sum(), *ends)]

    found = _over_courses(days, interval, "days long, spent double, won long, cpa_low double, cpa_high double")
    return found.select(*CAMPAIGN, "days", ratio("spent", "won", 1, 2).alias("blended_cpa"), *[F.nanvl(c, F.lit(None)).alias(c) for c in ("cpa_low", "cpa_high")])


def efficiency_change_drivers(days: DataFrame) -> DataFrame:
    """Each month's change in conversions per 100 spent, by campaign: moved budget and changed efficiency.

    A campaign's share of the month's cost times its conversions per cost, summed over campaigns, is the
    month's figure. The change of that product is split evenly between its two factors; moved budget counts by how
    far the campaign lies above the average. Campaigns of only one of two months have no share in the other.
    The sums per campaign and month are stored, so ``days`` is computed once.
    """
    months = materialize(
        days.groupBy(*CAMPAIGN, F.trunc("date", "month").alias("month"))
        .agg(F.sum("cost").alias("cost"), F.coalesce(F.sum("conversions"), F.lit(0)).alias("conversions"))
        .where("cost > 0")
    )
    totals = months.groupBy("month").agg(F.sum("cost").alias("all_cost"), F.sum("conversions").alias("all_conversions"))
    known = months.join(totals, "month").select(
        *CAMPAIGN,
        "month",
        (F.col("cost").cast("double") / F.col("all_cost").cast("double")).alias("w"),
        (F.col("conversions") / F.col("cost").cast("double")).alias("r"),
    )
    rates = totals.select("month", (F.col("all_conversions") / F.col("all_cost").cast("double")).alias("y"))
    pairs = rates.join(rates.select(F.add_months("month", 1).alias("month"), F.col("y").alias("y0")), "month")
    after = known.select(*CAMPAIGN, "month", "w", "r")
    before = known.select(*CAMPAIGN, F.add_months("month", 1).alias("month"), F.col("w").alias("w0"), F.col("r").alias("r0"))
    both = after.join(before, [*CAMPAIGN, "month"], "full").join(pairs, "month")
    w, w0 = (F.coalesce(c, F.lit(0.0)) for c in ("w", "w0"))
    r, r0 = F.coalesce("r", "r0"), F.coalesce("r0", "r")
    return both.select(
        "month",
        *CAMPAIGN,
        round_half_up(100 * (w - w0) * ((r0 + r) / 2 - (F.col("y0") + F.col("y")) / 2), 4).alias("budget_effect"),
        round_half_up(100 * (r - r0) * (w0 + w) / 2, 4).alias("efficiency_effect"),
    )


# Reference statements over the fact as ``unified_ads``.
CAMPAIGN_FLIGHTS_SQL = f"""
SELECT platform, campaign_id, first_date, last_date,
       CAST(first_date - LAG(last_date) OVER (PARTITION BY platform, campaign_id ORDER BY first_date) - 1 AS BIGINT) AS pause_days,
       {sql.money_r2("c")} AS total_cost, {sql.ratio("c", "v", 1, 2)} AS blended_cpa
FROM (SELECT platform, campaign_id, MIN(date) AS first_date, MAX(date) AS last_date, SUM(cost) AS c, SUM(conversions) AS v
      FROM (SELECT *, date - CAST(ROW_NUMBER() OVER (PARTITION BY platform, campaign_id ORDER BY date) AS INTEGER) AS run
            FROM ({CAMPAIGN_DAYS_SQL}) WHERE impressions > 0)
      GROUP BY platform, campaign_id, run)
"""

EFFICIENCY_CHANGE_DRIVERS_SQL = f"""
WITH months AS (SELECT platform, campaign_id, CAST(date_trunc('month', date) AS DATE) AS month, SUM(cost) AS c, COALESCE(SUM(conversions), 0) AS v
                FROM ({CAMPAIGN_DAYS_SQL}) GROUP BY ALL HAVING c > 0),
totals AS (SELECT month, SUM(c) AS c, SUM(v) AS v FROM months GROUP BY month),
known AS (SELECT m.*, {sql.d("m.c", "t.c")} AS w, {sql.d("m.v", "m.c")} AS r FROM months m JOIN totals t USING (month)),
pairs AS (SELECT b.month, a.month AS earlier, {sql.d("a.v", "a.c")} AS y0, {sql.d("b.v", "b.c")} AS y1
          FROM totals a JOIN totals b ON b.month = a.month + INTERVAL 1 MONTH),
present AS (SELECT DISTINCT p.*, k.platform, k.campaign_id FROM pairs p JOIN known k ON k.month IN (p.month, p.earlier)),
filled AS (SELECT p.*, COALESCE(a.w, 0) AS w0, COALESCE(b.w, 0) AS w1, COALESCE(a.r, b.r) AS r0, COALESCE(b.r, a.r) AS r1
           FROM present p LEFT JOIN known a ON a.month = p.earlier AND a.platform = p.platform AND a.campaign_id = p.campaign_id
           LEFT JOIN known b ON b.month = p.month AND b.platform = p.platform AND b.campaign_id = p.campaign_id)
SELECT month, platform, campaign_id, {sql.r("100.0 * (w1 - w0) * ((r0 + r1) / 2 - (y0 + y1) / 2)", 4)} AS budget_effect,
       {sql.r("100.0 * (r1 - r0) * (w0 + w1) / 2", 4)} AS efficiency_effect
FROM filled
"""
