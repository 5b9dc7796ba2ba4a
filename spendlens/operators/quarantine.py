"""Impossible feed rows: which ones they are, and why."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.audits import feed_union_sql

#: Views of a video and how far they got; none can exceed an earlier one.
WATCHED = ["video_views", "video_watch_25", "video_watch_50", "video_watch_75", "video_watch_100"]


def reasons(feed: DataFrame) -> Column:
    """Why a feed row cannot be true, in alphabetical order; an empty array for sound rows. NULL gives no reason."""
    numbers = [f.name for f in feed.schema.fields if f.dataType.typeName() in ("long", "double")]
    doubles = [f.name for f in feed.schema.fields if f.dataType.typeName() == "double"]
    infinite = [F.isnan(c) | (F.abs(c) == float("inf")) for c in doubles]
    faults = {
        "clicks": [F.col("clicks") > F.col("impressions")],
        "negative": [F.col(c) < 0 for c in numbers],
        "not_finite": infinite,
        "reach": [F.col("reach") > F.col("impressions")] if "reach" in numbers else [],
        "watch": [F.col(later) > F.col(earlier) for earlier, later in combinations([c for c in WATCHED if c in numbers], 2)],
    }
    # One NULL comparison must not hide another that holds.
    named = [F.when(reduce(or_, [F.coalesce(fault, F.lit(False)) for fault in found]), name) for name, found in faults.items() if found]
    return F.array_compact(F.array(*named))


def _row_sql(label: str, table: str, group_id: str, cols: list[str]) -> str:
    numbers = [c for c in cols if c not in ("date", "campaign_id", "campaign_name") and not c.endswith(("_id", "_name"))]
    finite = " AND ".join(f"COALESCE(isfinite(CAST({c} AS DOUBLE)), TRUE)" for c in numbers)
    negative = " OR ".join(f"COALESCE(NOT isnan(CAST({c} AS DOUBLE)) AND {c} < 0, FALSE)" for c in numbers)
    watched = [c for c in WATCHED if c in numbers]
    watch = " OR ".join(f"COALESCE({later} > {earlier}, FALSE)" for earlier, later in combinations(watched, 2)) or "FALSE"
    reach = "COALESCE(reach > impressions, FALSE)" if "reach" in numbers else "FALSE"
    faults = {"clicks": "COALESCE(clicks > impressions, FALSE)", "negative": negative, "not_finite": f"NOT ({finite})", "reach": reach, "watch": watch}
    named = ", ".join(f"CASE WHEN {fault} THEN '{name}' END" for name, fault in faults.items())
    return f"SELECT '{label}' AS platform, date, campaign_id, {group_id} AS ad_group_id, list_filter([{named}], lambda x: x IS NOT NULL) AS reasons FROM {table}"


QUARANTINE_FEED_ROWS_SQL = f"SELECT * FROM ({feed_union_sql(_row_sql)}) WHERE len(reasons) > 0"
