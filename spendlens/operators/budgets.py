"""Budget plans: where the same total spend is expected to bring the most conversions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.sources.tables import materialize

#: Places tried at once while a number is searched for, and how often: each round narrows the range 64-fold.
TRIED, ROUNDS = 63, 8
LEAST_ELASTICITY, MOST_ELASTICITY = 0.1, 0.9


def falling_to_zero(low: float, high: float, values: Callable[[np.ndarray], np.ndarray]) -> float:
    """Where a falling function reaches zero between ``low`` and ``high``, else the end nearer to it."""
    for _ in range(ROUNDS):
        places = np.linspace(low, high, TRIED + 2)
        above = np.flatnonzero(values(places) > 0)
        if not len(above):
            return low
        if above[-1] == len(places) - 1:
            return high
        low, high = places[above[-1]], places[above[-1] + 1]
    return (low + high) / 2


def platform_elasticity(days: DataFrame, platform: str) -> float:
    """How much of a change in spend reaches conversions: the exponent that explains best on which days they came.

    ``days`` has the ``costs`` and ``conversions`` of each campaign's days as arrays. The likelihood is concave, so
    its slope is searched for zero. Each round is one pass in which tasks return one row of sums.
    """
    rows = days.where(F.col("platform") == platform).select("costs", "conversions")

    def slopes(exponents: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(exponents))
            for batch in batches:
                for costs, conversions in batch.itertuples(index=False):
                    # Relative to the dearest day, so that no unit of money matters.
                    logs = np.log(costs / costs.max())
                    weights = np.exp(exponents[:, None] * logs)
                    total += (conversions * logs).sum() - conversions.sum() * (weights @ logs) / weights.sum(axis=1)
            yield pd.DataFrame({"slopes": [total.tolist()]})

        parts = rows.mapInPandas(sums, "slopes array<double>").select(F.posexplode("slopes").alias("at", "slope"))
        found = parts.groupBy("at").agg(F.sum("slope").alias("slope")).collect()
        out = np.zeros(len(exponents))
        for r in found:
            out[r["at"]] = r.slope
        # A slope of rounding errors alone is flat; then the smallest exponent holds.
        return np.where(np.abs(out) < 1e-9, 0, out)

    return float(falling_to_zero(LEAST_ELASTICITY, MOST_ELASTICITY, slopes))


def plan_campaign_budgets(days: DataFrame, most_change: float = 0.2) -> DataFrame:
    """Each campaign's planned spend under diminishing returns, no budget changing by more than ``most_change``.

    ``days`` are resolved sums per campaign and date. Spending s instead of C brings V (s / C)^b conversions, with
    one b per platform. At the best plan a further unit of money brings the same everywhere, except where a
    budget is at its limit, so one number, that common return, decides all budgets. It is searched for by
    passes over one row per campaign. Campaigns without conversions get what is left, all by the same share.
    """
    spent = days.where("cost > 0").withColumns({"c": F.col("cost").cast("double"), "v": F.coalesce("conversions", F.lit(0))})
    ordered = F.sort_array(F.collect_list(F.struct("date", "c", "v")))
    courses = materialize(
        spent.groupBy("platform", "campaign_id")
        .agg(ordered.alias("days"), F.sum("cost").cast("double").alias("current_spend"), F.sum("v").alias("current_conversions"))
        .select("*", F.col("days.c").alias("costs"), F.col("days.v").alias("conversions"))
        .drop("days")
    )
    platforms = sorted(r.platform for r in courses.select("platform").distinct().collect())
    exponents = {p: platform_elasticity(courses, p) for p in platforms}
    b = F.lit(None).cast("double")
    for platform, exponent in exponents.items():
        b = F.when(F.col("platform") == platform, exponent).otherwise(b)
    campaigns = courses.select("platform", "campaign_id", "current_spend", "current_conversions", b.alias("elasticity"))
    won = F.col("current_conversions") > 0
    # Logarithm of the return of a further unit of money at today's spend.
    today = F.log(F.col("elasticity") * F.col("current_conversions") / F.col("current_spend"))
    least, most = 1 - most_change, 1 + most_change

    def share(common: Column) -> Column:
        """Planned over current spend where further money brings the return ``common``."""
        return F.greatest(F.lit(least), F.least(F.lit(most), F.exp((today - common) / (1 - F.col("elasticity")))))

    idle, active, low, high = campaigns.agg(
        F.sum(F.when(~won, F.col("current_spend"))), F.sum(F.when(won, F.col("current_spend"))), F.min(F.when(won, today)), F.max(F.when(won, today))
    ).first() or (None,) * 4
    idle, active = idle or 0.0, active or 0.0
    wanted = idle + active - least * idle
    common, rest = 0.0, 1.0
    if active:
        rest = max(least, (idle + active - most * active) / idle) if idle else 1.0

        def too_much(places: np.ndarray) -> np.ndarray:
            planned = [F.sum(F.when(won, share(F.lit(float(p))) * F.col("current_spend"))) for p in places]
            return np.array(campaigns.agg(*planned).first()) - wanted

        # Beyond these ends every budget is at its limit.
        common = falling_to_zero(low - 2, high + 2, too_much)
    planned = F.when(won, share(F.lit(common))).otherwise(F.lit(rest))
    return campaigns.select(
        "platform",
        "campaign_id",
        "current_spend",
        (planned * F.col("current_spend")).alias("planned_spend"),
        "current_conversions",
        (F.col("current_conversions") * F.pow(planned, F.col("elasticity"))).alias("expected_conversions"),
        "elasticity",
    )
