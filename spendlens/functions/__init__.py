"""Column-level building blocks: rounding, safe division, exact sums, weekdays."""

from spendlens.functions.metrics import (
    day_of_week,
    day_of_week_num,
    day_order,
    exact_mean,
    mean_of,
    money_sum,
    money_total,
    plain_number,
    rate_sum,
    ratio,
    round_half_up,
    safe_div,
)

__all__ = [
    "day_of_week",
    "day_of_week_num",
    "day_order",
    "exact_mean",
    "mean_of",
    "money_sum",
    "money_total",
    "plain_number",
    "rate_sum",
    "ratio",
    "round_half_up",
    "safe_div",
]
