"""SQL text for the reference statements that check each query on DuckDB.

The helpers spell the numeric conventions of ``spendlens.functions.metrics``
in standard SQL, so a statement written with them states the same result:

* ``r(x, n)``: ``Rn(x)``, rounding half away from zero at ``n`` places.
* ``d(a, b)``: ``a / b`` in double precision, NULL for a zero or NULL divisor.
* ``money(c)``: exact sum of values taken to 6 decimals; ``money_r2`` rounds it.
* ``mean(c, n)``: mean of stored 4-decimal rates, rounded in exact integers.

Every statement reads the fact as ``unified_ads``; ``with_fact`` puts the
fact's own statement in front as a common table expression.
"""

from __future__ import annotations


def r(x: str, n: int) -> str:
    scale = f"{10**n}.0"
    return f"(round(({x}) * {scale}) / {scale})"


def d(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


def ratio(a: str, b: str, k: int, n: int) -> str:
    return r(d(a, b) if k == 1 else f"{d(a, b)} * {k}.0", n)


def money(c: str) -> str:
    return f"SUM(CAST({c} AS DECIMAL(28,6)))"


def money_r2(exact: str) -> str:
    return f"CAST(ROUND({exact}, 2) AS DOUBLE)"


def rate_units(c: str) -> str:
    """Exact sum of 4-decimal values, in units of 0.0001."""
    return f"SUM(CAST(round(CAST({c} AS DOUBLE) * 10000.0) AS HUGEINT))"


def mean_of(units: str, count: str, n: int) -> str:
    """``units / count`` (units of 0.0001) rounded half away from zero to ``n`` places, for non-negative values."""
    div = f"(({count}) * {10 ** (4 - n)})"
    return f"(CAST((({units}) * 2 + {div}) // NULLIF({div} * 2, 0) AS DOUBLE) / {10**n}.0)"


def mean(c: str, n: int) -> str:
    """Exact mean of the non-NULL 4-decimal values of ``c``, rounded to ``n`` places."""
    return mean_of(rate_units(c), f"COUNT({c})", n)


def plain(x: str, places: int) -> str:
    """A number as text without digit grouping or trailing zeros."""
    text = f"CAST(CAST({x} AS DECIMAL(38,{places})) AS VARCHAR)"
    return f"regexp_replace({text}, '\\.?0+$', '')" if places else text


def with_fact(fact_sql: str, sql: str) -> str:
    """Prefix ``sql`` with the fact as the common table expression ``unified_ads``."""
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH unified_ads AS ({fact_sql}),\n{body[5:]}"
    return f"WITH unified_ads AS ({fact_sql})\n{body}"
