"""The fact at its stated grain: one row per date, platform, campaign and ad group.

Feeds deliver some rows again, unchanged or restated. Of several deliveries of an ad group's day one
stays whole: the one with the most conversions, as these are credited late, and among equals the greatest
in the other columns. That order is total, so neither the order of files nor a repeated delivery
changes the result, and new deliveries can be compared with rows already stored.

Rows are moved between tasks once, by campaign and day, and without the columns that follow from others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import metrics as m
from spendlens.functions.metrics import MONEY_TYPE
from spendlens.operators.unify import unified_rows
from spendlens.sources.schemas import TAG_COLUMNS, UNTAGGED_FIELDS
from spendlens.sources.tables import AdTables

GRAIN = ["date", "platform", "campaign_id", "ad_group_id"]
UNTAGGED = [f.name for f in UNTAGGED_FIELDS]
#: Deliveries are compared by these columns, one after the other; NULL ranks lowest.
RANKED_BY = ["conversions", *[c for c in UNTAGGED if c not in (*GRAIN, "conversions")]]

#: Columns that follow from others, on every platform. All of these stand before them in ``RANKED_BY`` or in ``GRAIN``,
#: so deliveries that are equal up to there are equal here too.
DERIVED = {
    "day_of_week": lambda: m.day_of_week("date"),
    "day_of_week_num": lambda: m.day_of_week_num("date"),
    "ctr": m.ctr,
    "cvr": m.cvr,
    "cpa": m.cpa,
    "cpm": m.cpm,
    "video_view_rate": m.video_view_rate,
    "roas": m.roas,
    "video_completion_rate": m.video_completion_rate,
    "social_engagement_rate": m.social_engagement_rate,
}
COMPARED = [c for c in RANKED_BY if c not in DERIVED]


def best_deliveries(rows: DataFrame, compared: list[str]) -> DataFrame:
    """The columns ``compared`` of the delivery that stays for each key of ``GRAIN``, NULL being a value like any other.

    ``compared`` is a beginning of ``COMPARED``: later columns can't change the earlier ones of the greatest row.
    The result lies in tasks by platform, campaign id and date, so sums by these need no further shuffle.
    """
    dealt = rows.select(*GRAIN, *compared).repartition("platform", "campaign_id", "date")
    best = dealt.groupBy(*GRAIN).agg(F.max(F.struct(*compared)).alias("_row"))
    return best.select(*GRAIN, *[F.col("_row")[c].alias(c) for c in compared])


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One of the untagged fact rows for each key of ``GRAIN``."""
    return best_deliveries(rows, COMPARED).select(*[DERIVED[c]().alias(c) if c in DERIVED else c for c in UNTAGGED])


def only_value(column: str) -> Column:
    """The single distinct value of a group, NULL if it has none or several."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)


def with_single_tags(rows: DataFrame, objectives: DataFrame) -> DataFrame:
    """Tag rows by exact campaign name without ever multiplying them: entries that disagree give NULL."""
    names = objectives.where("campaign_name IS NOT NULL").groupBy("campaign_name").agg(*map(only_value, TAG_COLUMNS))
    return rows.join(names, "campaign_name", "left").select(*rows.columns, *TAG_COLUMNS)


def resolved_ads(tables: AdTables) -> DataFrame:
    """The fact with one row per key of ``GRAIN``, as a lazy plan."""
    return with_single_tags(latest_deliveries(unified_rows(tables)), tables.objectives)


def campaign_days(tables: AdTables) -> DataFrame:
    """Resolved cost, conversions and impressions of each platform, campaign id and date.

    ``cost`` is an exact decimal. Counts and costs are NULL when nothing is summed.
    """
    return (
        best_deliveries(unified_rows(tables), COMPARED[: COMPARED.index("cost") + 1])
        .groupBy("platform", "campaign_id", "date")
        .agg(F.sum(F.col("cost").cast(MONEY_TYPE)).alias("cost"), F.sum("conversions").alias("conversions"), F.sum("impressions").alias("impressions"))
    )


# Reference statements over the fact as ``unified_ads``.
_SINGLE = ", ".join(f"CASE WHEN COUNT(DISTINCT {c}) = 1 THEN MIN({c}) END AS {c}" for c in TAG_COLUMNS)
RESOLVED_ROWS_SQL = f"""
SELECT {", ".join(UNTAGGED)} FROM unified_ads
QUALIFY ROW_NUMBER() OVER (PARTITION BY {", ".join(GRAIN)} ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in RANKED_BY)}) = 1
"""
RESOLVED_ADS_SQL = f"""
SELECT r.*, {", ".join(f"t.{c}" for c in TAG_COLUMNS)} FROM ({RESOLVED_ROWS_SQL}) r
LEFT JOIN (SELECT campaign_name, {_SINGLE} FROM campaign_objectives GROUP BY campaign_name) t ON r.campaign_name = t.campaign_name
"""
CAMPAIGN_DAYS_SQL = f"""
SELECT platform, campaign_id, date, SUM(CAST(cost AS DECIMAL(28,6))) AS cost, CAST(SUM(conversions) AS BIGINT) AS conversions,
       CAST(SUM(impressions) AS BIGINT) AS impressions
FROM ({RESOLVED_ROWS_SQL}) GROUP BY platform, campaign_id, date
"""
