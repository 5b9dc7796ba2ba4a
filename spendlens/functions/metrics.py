"""Numeric conventions shared by every measure.

* ``Rn(x)``: multiply by 10ⁿ, round half away from zero, divide by 10ⁿ.
* ``d(a, b)``: ``a / b`` in double precision, NULL when ``b`` is 0 or NULL.
* Money is summed exactly: each value is taken to 6 decimals and summed as a
  decimal, so totals do not depend on the order in which partitions combine.
* Means of stored 4-decimal rates are exact decimal sums over their count.

All helpers return ``Column`` expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money values are taken to 6 decimals before summing; 22 integer digits
# leave room for sums over any realistic number of rows.
MONEY_TYPE = "decimal(28,6)"
# Stored rates carry 4 decimals. Their sums are decimal(28,4), which leaves
# 14 decimals for a quotient by a row count, so rounding a mean sees its
# exact value.
RATE_TYPE = "decimal(18,4)"
RATE_SUM_TYPE = "decimal(28,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x: str | Column, n: int) -> Column:
    """``Rn(x)`` on a double: round ``x·10ⁿ`` half away from zero, then divide by ``10ⁿ``."""
    if n == 0:
        return F.round(_col(x), 0)
    scale = float(10**n)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """``d(a, b)``: double division that yields NULL for a zero or NULL divisor."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def ratio(a: str | Column, b: str | Column, scale: float, n: int) -> Column:
    """``Rn(d(a, b) · scale)``: divide, then scale, then round, in that order."""
    q = safe_div(a, b)
    return round_half_up(q if scale == 1 else q * F.lit(float(scale)), n)


def money_sum(c: str | Column) -> Column:
    """Exact sum of money values taken to 6 decimals, as a decimal; NULL when nothing is summed."""
    return F.sum(_col(c).cast(MONEY_TYPE))


def money_total(exact: str | Column, n: int = 2) -> Column:
    """Round an exact decimal total half away from zero to ``n`` places and return a double."""
    return F.round(_col(exact), n).cast("double")


def exact_mean(c: str | Column, n: int) -> Column:
    """Mean of the non-NULL stored values, taken to 4 decimals, rounded to ``n`` places.

    The sum is an exact decimal and the division happens in decimal, so the
    half-away-from-zero rounding sees the true mean.
    """
    return mean_of(rate_sum(c), F.count(_col(c)), n)


def rate_sum(c: str | Column) -> Column:
    """Exact sum of stored rates taken to 4 decimals; combine partial sums with ``F.sum``."""
    return F.sum(_col(c).cast(RATE_TYPE))


def mean_of(total: str | Column, count: str | Column, n: int) -> Column:
    """Round ``total / count`` half away from zero to ``n`` places, dividing in decimal."""
    quotient = F.try_divide(_col(total).cast(RATE_SUM_TYPE), _col(count))
    return F.round(quotient, n).cast("double")


def plain_number(x: str | Column, places: int) -> Column:
    """A number written without digit grouping or trailing zeros: 9.8, 10, 9.81."""
    text = _col(x).cast(f"decimal(38,{places})").cast("string")
    return F.regexp_replace(text, r"\.?0+$", "") if places > 0 else text


def day_of_week(date: str | Column) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(_col(date), "EEEE")


def day_of_week_num(date: str | Column) -> Column:
    """Weekday number from Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(date)).cast("long")


def day_order(day_num: str | Column) -> Column:
    """Reorder a Sunday-first weekday number to run from Monday 1 to Sunday 7."""
    return ((_col(day_num) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("long")


# The per-row rates of the fact, each in the units the dashboard shows.


def ctr(clicks: str | Column = "clicks", impressions: str | Column = "impressions") -> Column:
    """Click-through rate in percent, 4 places."""
    return ratio(clicks, impressions, 100, 4)


def avg_cpc(cost: str | Column = "cost", clicks: str | Column = "clicks") -> Column:
    """Cost per click, 4 places."""
    return ratio(cost, clicks, 1, 4)


def cvr(conversions: str | Column = "conversions", clicks: str | Column = "clicks") -> Column:
    """Conversions per click in percent, 4 places."""
    return ratio(conversions, clicks, 100, 4)


def cpa(cost: str | Column = "cost", conversions: str | Column = "conversions") -> Column:
    """Cost per conversion, 4 places."""
    return ratio(cost, conversions, 1, 4)


def cpm(cost: str | Column = "cost", impressions: str | Column = "impressions") -> Column:
    """Cost per thousand impressions, 4 places."""
    return ratio(cost, impressions, 1000, 4)


def video_view_rate(video_views: str | Column = "video_views", impressions: str | Column = "impressions") -> Column:
    """Video views per impression in percent, 4 places."""
    return ratio(video_views, impressions, 100, 4)


def roas(conversion_value: str | Column = "conversion_value", cost: str | Column = "cost") -> Column:
    """Return on ad spend as a multiple, 4 places."""
    return ratio(conversion_value, cost, 1, 4)


def video_completion_rate(
    video_watch_100: str | Column = "video_watch_100", video_views: str | Column = "video_views"
) -> Column:
    """Completed views per view in percent, 4 places."""
    return ratio(video_watch_100, video_views, 100, 4)


def social_engagement_rate(
    likes: str | Column = "likes",
    shares: str | Column = "shares",
    comments: str | Column = "comments",
    impressions: str | Column = "impressions",
) -> Column:
    """Likes, shares and comments per impression in percent, 4 places; NULL if a counter is NULL."""
    return ratio(_col(likes) + _col(shares) + _col(comments), impressions, 100, 4)
