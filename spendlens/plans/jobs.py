"""Stored-table jobs: build, refresh a range of days, load the lookup, validate, refresh sheets.

Each job writes with the DataFrame writer and returns what it stored, read
back, so a caller sees the table exactly as later readers will.

The fact is stored as Parquet partitioned by ``date``. Day filters then
prune whole folders, and a refresh of late or restated days writes only
those days. Tables are stored in versions (``spendlens.sources.versions``):
readers see the earlier table whole until a job is done, however it ends.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import audits, distributions, quarantine, reports
from spendlens.operators.filters import FilterSelection, apply_filters, date_predicate
from spendlens.operators.measures import (
    fact_sums,
    presummed,
    Sums,
    kpi_summary,
    kpi_total_spend,
    partial_sums,
)
from spendlens.operators.restatements import resolved_ads
from spendlens.operators.unify import PLATFORMS, unified_ads, unified_rows
from spendlens.sources.schemas import FACT_SCHEMA, OBJECTIVES_SCHEMA, TAG_COLUMNS
from spendlens.sources.tables import (
    AdTables,
    is_folder,
    load_tables,
    materialize,
    read_fact,
    replace_table,
)
from spendlens.sources.versions import latest_version, read_version, write_version

FACT_PARTITION = "date"


def refuse_streamed(spark: SparkSession, target: str) -> None:
    """Raise if a stream appends to ``target``: it keeps its own record of the files, which no other job may change."""
    if is_folder(spark, f"{target.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{target} is written by a stream; publish it to another folder and use that")


def replace_fact(spark: SparkSession, fact: DataFrame, target: str) -> DataFrame:
    """Store ``fact`` at ``target`` as a full refresh."""
    refuse_streamed(spark, target)
    write_version(fact, target, FACT_PARTITION)
    return read_fact(spark, target)


def build_unified_ads(spark: SparkSession, tables: AdTables | str, target: str) -> DataFrame:
    """Build the fact from the feeds and the lookup and store it at ``target`` as a full refresh.

    ``tables`` is either the loaded inputs or a directory of Parquet tables.
    Rerunning replaces the stored rows, so the table never grows by reruns, and a
    build that fails leaves the rows stored before. A fact that a stream writes is refused.
    """
    inputs = load_tables(spark, tables) if isinstance(tables, str) else tables
    return replace_fact(spark, unified_ads(inputs), target)


def publish_streamed_fact(spark: SparkSession, streamed: str, target: str) -> DataFrame:
    """Store what a stream has written to ``streamed`` so far as a plain fact at ``target``, which jobs can refresh.

    The streamed fact and its progress stay as they are, so the stream can go on and be published again.
    """
    fact = read_fact(spark, streamed) if is_folder(spark, streamed) else spark.createDataFrame([], FACT_SCHEMA)
    return replace_fact(spark, fact, target)


def resolve_restatements(spark: SparkSession, tables: AdTables | str, target: str) -> DataFrame:
    """Store the fact with one row per date, platform, campaign and ad group at ``target``, as a full refresh."""
    inputs = load_tables(spark, tables) if isinstance(tables, str) else tables
    return replace_fact(spark, resolved_ads(inputs), target)


def refresh_unified_ads_dates(
    spark: SparkSession,
    tables: AdTables | str,
    target: str,
    first_date: str | dt.date,
    last_date: str | dt.date,
) -> DataFrame:
    """Rebuild the days ``first_date`` to ``last_date`` of the stored fact from the current feeds.

    The day predicate is pushed into the feed scans, so only those days are
    read, and every other day stays as stored. A stored day of the range that
    no longer has any feed rows is gone. A fact that a stream still appends
    to is refused before anything is written.
    """
    refuse_streamed(spark, target)
    if not latest_version(spark, target):
        raise ValueError(f"{target} holds no stored fact; build it first")
    inputs = load_tables(spark, tables) if isinstance(tables, str) else tables
    first, last = str(first_date), str(last_date)
    fresh = unified_ads(inputs).where(date_predicate(first_date, last_date))
    write_version(fresh, target, FACT_PARTITION, keep=lambda day: not first <= day <= last)
    return read_fact(spark, target)


def load_campaign_objectives(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Replace the stored lookup by ``rows``, unchanged.

    No trimming, case change, deduplication or check of the tag values takes
    place: repeated lines and NULL tags are stored as given.
    """
    write_version(rows.select(*[F.col(f.name).cast(f.dataType) for f in OBJECTIVES_SCHEMA.fields]), target)
    return read_version(spark, target, OBJECTIVES_SCHEMA)


def quarantine_feed_rows(spark: SparkSession, tables: AdTables | str, target: str) -> DataFrame:
    """Part each feed into sound rows, in its own columns, and impossible ones with their reasons; return the latter.

    They are stored at ``target`` under ``sound/<feed>`` and ``impossible/<feed>``. Raises if a row got lost.
    """
    inputs = load_tables(spark, tables) if isinstance(tables, str) else tables
    found = []
    for platform, feed in zip(PLATFORMS, (inputs.facebook, inputs.google, inputs.tiktok)):
        judged = feed.withColumn("reasons", quarantine.reasons(feed))
        parts = {"sound": judged.where("size(reasons) = 0").drop("reasons"), "impossible": judged.where("size(reasons) > 0")}
        stored = {}
        for name, rows in parts.items():
            path = f"{target.rstrip('/')}/{name}/{platform.table}"
            write_version(rows, path)
            stored[name] = read_version(spark, path, rows.schema)
        if feed.count() != sum(rows.count() for rows in stored.values()):
            raise RuntimeError(f"the parts of {platform.table} differ from the feed; it changed while it was read")
        found.append(
            stored["impossible"].select(F.lit(platform.label).alias("platform"), "date", "campaign_id", F.col(platform.ad_group_id).alias("ad_group_id"), "reasons")
        )
    return reduce(DataFrame.unionByName, found)


def store_count_sketches(spark: SparkSession, tables: AdTables | str, target: str) -> DataFrame:
    """Store daily sketches of the campaigns and ad groups in the feeds, and return the counts of 30-day ranges.

    The counts are read from the stored sketches alone, as those of any other range can be (``counts_over_days``).
    """
    inputs = load_tables(spark, tables) if isinstance(tables, str) else tables
    sketches = distributions.daily_count_sketches(unified_rows(inputs))
    write_version(sketches, target)
    return distributions.counts_over_days(read_version(spark, target, sketches.schema))


def validation_reports(fact: DataFrame) -> DataFrame:
    """Rows and totals per platform, day coverage and objective coverage, stacked under the column ``report``.

    The fact is read once, into sums per platform, day, campaign and tags that all four reports are
    made of. Columns that a report lacks are NULL. Campaigns without an objective are the rows of
    ``objective_coverage`` whose ``campaign_objective`` is NULL.
    """
    sums = materialize(partial_sums(fact, ["platform", "date", "campaign_name", *TAG_COLUMNS]))
    reports = {
        "rows_by_platform": audits.rows_by_platform(sums, presummed),
        "platform_totals": audits.platform_totals(sums, presummed),
        "date_coverage": audits.date_coverage(sums),
        "objective_coverage": audits.objective_coverage(sums, presummed),
    }
    named = [rows.select(F.lit(name).alias("report"), "*") for name, rows in reports.items()]
    return reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True), named)


def validate_unified_ads(spark: SparkSession, fact_path: str) -> DataFrame:
    """Run the four validation reports over the stored fact at ``fact_path``."""
    return validation_reports(read_fact(spark, fact_path))


@dataclass(frozen=True)
class DashboardContext:
    """Shared state of the dashboard: the filter selection and the highlighted objective."""

    selection: FilterSelection = field(default_factory=FilterSelection)
    selected_objective: str = "All"


def dashboard_sheets(fact: DataFrame, context: DashboardContext, sums: Sums = fact_sums) -> dict[str, DataFrame]:
    """The twelve sheets of the dashboard over the rows the shared filters keep.

    ``fact`` is the fact itself, or, with ``sums=presummed``, a table of
    partial sums made by ``sheet_cube`` from the kept rows. A thirteenth
    table, ``kpi_scorecard``, flags the cards that matter for the selected
    objective.
    """
    kept = apply_filters(fact, context.selection) if sums is fact_sums else fact
    summary = kpi_summary(kept, sums=sums)
    return {
        "kpi_total_spend": kpi_total_spend(kept, sums),
        "kpi_impressions": summary.select("impressions"),
        "kpi_conversions": summary.select("conversions"),
        "kpi_cpa": summary.select("blended_cpa"),
        "kpi_ctr": summary.select("blended_ctr"),
        "kpi_cvr": summary.select("blended_cvr"),
        "kpi_cpc": summary.select("blended_cpc"),
        "budget_allocation": reports.budget_allocation(kept, sums),
        "cpa_by_platform": reports.cpa_by_platform(kept, sums),
        "daily_spend_trend": reports.daily_spend_trend(kept, sums),
        "campaign_cpa_ranking": reports.campaign_cpa_ranking(kept, sums),
        "ctr_by_day_of_week": reports.ctr_by_day_of_week(kept, sums),
        "kpi_scorecard": reports.objective_scorecard(kept, context.selected_objective, sums=sums),
    }


# Grain of the table of partial sums behind the dashboard sheets: every
# sheet groups by some of these columns.
CUBE_KEYS = ["date", "day_of_week_num", "day_of_week", "platform", "campaign_name"]


def sheet_cube(fact: DataFrame, selection: FilterSelection) -> DataFrame:
    """Additive sums of the kept rows per campaign and day, which every sheet is made of."""
    return partial_sums(apply_filters(fact, selection), CUBE_KEYS)


def dashboard_refresh(
    spark: SparkSession, fact: DataFrame, context: DashboardContext, target: str
) -> DataFrame:
    """Recompute the twelve sheets under one filter context and store each under ``target``.

    The fact is read once: the kept rows are reduced to one row of partial
    sums per campaign and day (``sheet_cube``), a table that grows with days
    and campaigns, not with rows. It is stored under ``target`` and every
    sheet is computed from it. Returns one row per sheet with its row count
    and folder.
    """
    root = target.rstrip("/")
    replace_table(sheet_cube(fact, context.selection), f"{root}/_sheet_cube")
    cube = spark.read.parquet(f"{root}/_sheet_cube")
    written = []
    for name, sheet in dashboard_sheets(cube, context, presummed).items():
        path = f"{root}/{name}"
        replace_table(sheet, path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "sheet string, rows bigint, path string")
