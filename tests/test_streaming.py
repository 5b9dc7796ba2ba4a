"""Streaming builds over feed folders that receive files in several drops, with restarts between them."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens.operators.reports import daily_spend_trend
from spendlens.operators.audits import platform_totals
from spendlens.operators.unify import unified_ads
from spendlens.plans.jobs import publish_streamed_fact, refresh_unified_ads_dates
from spendlens.sources.tables import AdTables, load_tables, read_fact
from spendlens.streaming.feeds import (
    FeedFolder,
    feed_folders_of,
    stream_daily_spend_trend,
    stream_platform_totals,
    stream_unified_ads,
)
from tests.helpers import bag

FEEDS = ("facebook_ads", "google_ads", "tiktok_ads")


def _drops(tables: AdTables):
    """Three deliveries per feed: January to mid-February, the rest, and late January restatements."""
    split = F.col("date") < F.lit("2025-02-15").cast("date")
    late = (F.col("date") < F.lit("2025-01-08").cast("date")) & (F.col("impressions") > 0)
    feeds = {"facebook_ads": tables.facebook, "google_ads": tables.google, "tiktok_ads": tables.tiktok}
    return [
        {name: df.where(split) for name, df in feeds.items()},
        {name: df.where(~split) for name, df in feeds.items()},
        {name: df.where(late).withColumn("conversions", F.col("conversions") + 2) for name, df in feeds.items()},
    ]


def _deliver(drop, root: str, number: int) -> None:
    for name, df in drop.items():
        folder = f"{root}/{name}"
        os.makedirs(folder, exist_ok=True)
        pq.write_table(df.toArrow(), f"{folder}/drop-{number}.parquet")


def _delivered(spark, root: str, tables: AdTables) -> AdTables:
    def read(name):
        return spark.read.schema(tables.__getattribute__({"facebook_ads": "facebook", "google_ads": "google", "tiktok_ads": "tiktok"}[name]).schema).parquet(f"{root}/{name}")

    return AdTables(read("facebook_ads"), read("google_ads"), read("tiktok_ads"), tables.objectives)


def _run_drops(spark, data_dir, root, job):
    tables = load_tables(spark, f"{data_dir}/odd")
    feeds = [FeedFolder(name, f"{root}/{name}") for name in FEEDS]
    results = []
    for number, drop in enumerate(_drops(tables)):
        _deliver(drop, f"{root}/in", number)
        results.append(job([FeedFolder(f.table, f"{root}/in/{f.table}") for f in feeds], tables.objectives))
    return tables, results


def test_stream_unified_ads_survives_restarts(spark, data_dir, scratch):
    target, checkpoint = f"{scratch}/fact", f"{scratch}/checkpoint"

    def job(feeds, objectives):
        return stream_unified_ads(spark, feeds, objectives, target, checkpoint).collect()

    tables, results = _run_drops(spark, data_dir, scratch, job)
    expected = unified_ads(_delivered(spark, f"{scratch}/in", tables)).collect()
    assert bag(results[-1]) == bag(expected)
    assert len(results[0]) < len(results[1]) < len(results[2])
    # A run with nothing new adds nothing.
    again = stream_unified_ads(
        spark, [FeedFolder(n, f"{scratch}/in/{n}") for n in FEEDS], tables.objectives, target, checkpoint
    ).count()
    assert again == len(expected)


def test_running_totals_take_late_restatements(spark, data_dir, scratch):
    def daily(feeds, objectives):
        return stream_daily_spend_trend(spark, feeds, objectives, f"{scratch}/daily", f"{scratch}/ck-daily").collect()

    tables, results = _run_drops(spark, data_dir, scratch, daily)
    delivered = unified_ads(_delivered(spark, f"{scratch}/in", tables))
    assert bag(results[-1]) == bag(daily_spend_trend(delivered).collect())
    january = [r for r in results[1] if r.date.isoformat() < "2025-01-08"]
    january_after = [r for r in results[2] if r.date.isoformat() < "2025-01-08"]
    assert len(january) == len(january_after) and january != january_after

    feeds = [FeedFolder(n, f"{scratch}/in/{n}") for n in FEEDS]
    totals = stream_platform_totals(spark, feeds, tables.objectives, f"{scratch}/totals", f"{scratch}/ck-totals")
    assert bag(totals.collect()) == bag(platform_totals(delivered).collect())


def test_feeds_in_part_files_give_the_batch_result_and_refuse_a_refresh(spark, data_dir, scratch):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    feeds = {"facebook_ads": tables.facebook, "google_ads": tables.google, "tiktok_ads": tables.tiktok}
    for name, df in feeds.items():
        df.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    folders = feed_folders_of(spark, scratch)
    fact = stream_unified_ads(spark, folders, tables.objectives, f"{scratch}/fact", f"{scratch}/progress")
    stored = bag(fact.collect())
    assert stored == bag(unified_ads(tables).collect())
    with pytest.raises(ValueError, match="stream"):
        refresh_unified_ads_dates(spark, tables, f"{scratch}/fact", "2025-01-01", "2025-01-02")
    assert bag(read_fact(spark, f"{scratch}/fact").collect()) == stored
    publish_streamed_fact(spark, f"{scratch}/fact", f"{scratch}/published")
    refreshed = refresh_unified_ads_dates(spark, tables, f"{scratch}/published", "2025-01-01", "2025-01-02")
    assert bag(refreshed.collect()) == stored


def test_empty_feeds_give_empty_tables(spark, data_dir, scratch):
    tables = load_tables(spark, f"{data_dir}/odd")
    for name in FEEDS:
        os.makedirs(f"{scratch}/{name}")
    feeds = [FeedFolder(name, f"{scratch}/{name}") for name in FEEDS]
    for job in (stream_unified_ads, stream_daily_spend_trend, stream_platform_totals):
        assert job(spark, feeds, tables.objectives, f"{scratch}/{job.__name__}", f"{scratch}/progress-{job.__name__}").count() == 0
