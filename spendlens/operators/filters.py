"""The dashboard's four shared filters: dates, platforms, objectives and funnel stages.

A filter is one predicate placed above the fact, so Catalyst pushes the date
and platform parts into the feed scans (and prunes whole union branches for
platforms not chosen) before any row is joined or aggregated. ``'All'``
adds no predicate and keeps rows with NULL tags; a named list keeps only
exact matches, so NULL tags are dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "All"
Values = str | Sequence[str] | None


def _date(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def values_predicate(column: str, values: Values) -> Column | None:
    """Exact membership in ``values``; None (no predicate) for ``'All'``."""
    if values is None or (isinstance(values, str) and values == ALL):
        return None
    chosen = [values] if isinstance(values, str) else list(values)
    return F.col(column).isin(chosen)


def date_predicate(start: str | dt.date | None, end: str | dt.date | None) -> Column | None:
    """Both bounds inclusive; a missing bound is open."""
    preds = []
    if start is not None:
        preds.append(F.col("date") >= _date(start))
    if end is not None:
        preds.append(F.col("date") <= _date(end))
    if not preds:
        return None
    return preds[0] if len(preds) == 1 else preds[0] & preds[1]


def _where(fact: DataFrame, pred: Column | None) -> DataFrame:
    return fact if pred is None else fact.where(pred)


def filter_date_range(fact: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both inclusive."""
    return _where(fact, date_predicate(start, end))


def filter_platform(fact: DataFrame, values: Values) -> DataFrame:
    """Rows of the chosen platforms; ``'All'`` keeps every row."""
    return _where(fact, values_predicate("platform", values))


def filter_objective(fact: DataFrame, values: Values) -> DataFrame:
    """Rows whose campaign objective is one of the chosen goals; ``'All'`` keeps every row."""
    return _where(fact, values_predicate("campaign_objective", values))


def filter_funnel_stage(fact: DataFrame, values: Values) -> DataFrame:
    """Rows whose funnel stage is one of the chosen stages; ``'All'`` keeps every row."""
    return _where(fact, values_predicate("funnel_stage", values))


@dataclass(frozen=True)
class FilterSelection:
    """One filter context shared by every sheet of the dashboard."""

    start: str | None = None
    end: str | None = None
    platforms: Values = ALL
    objectives: Values = ALL
    stages: Values = ALL

    def predicate(self) -> Column | None:
        preds = [
            p
            for p in (
                date_predicate(self.start, self.end),
                values_predicate("platform", self.platforms),
                values_predicate("campaign_objective", self.objectives),
                values_predicate("funnel_stage", self.stages),
            )
            if p is not None
        ]
        if not preds:
            return None
        out = preds[0]
        for p in preds[1:]:
            out = out & p
        return out


def apply_filters(fact: DataFrame, selection: FilterSelection) -> DataFrame:
    """All four filters at once, combined with AND, ahead of any report."""
    return _where(fact, selection.predicate())


def _sql_values(column: str, values: Values) -> str | None:
    if values is None or (isinstance(values, str) and values == ALL):
        return None
    chosen = [values] if isinstance(values, str) else list(values)
    quoted = ", ".join("'" + v.replace("'", "''") + "'" for v in chosen)
    return f"{column} IN ({quoted})"


def selection_sql(selection: FilterSelection) -> str:
    """The selection as a SQL condition, ``TRUE`` when it keeps every row."""
    parts = []
    if selection.start is not None:
        parts.append(f"date >= DATE '{selection.start}'")
    if selection.end is not None:
        parts.append(f"date <= DATE '{selection.end}'")
    for column, values in (
        ("platform", selection.platforms),
        ("campaign_objective", selection.objectives),
        ("funnel_stage", selection.stages),
    ):
        part = _sql_values(column, values)
        if part:
            parts.append(part)
    return " AND ".join(parts) if parts else "TRUE"
