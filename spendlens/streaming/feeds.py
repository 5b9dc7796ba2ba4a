"""Incremental builds from feed files arriving in folders.

Each platform feed is a folder that receives new files over time; it is read
as a file stream with its declared schema, normalized exactly like the batch
build, stacked with the other feeds and tagged by a stream-static left join
against the lookup. Progress lives in a checkpoint folder, so a stopped
query restarts where it left off:

* ``stream_unified_ads`` appends fact rows through the Parquet file sink,
  whose commit log makes every micro-batch land exactly once.
* ``stream_daily_spend_trend`` and ``stream_platform_totals`` keep running
  sums in Spark's state store, keyed by day and platform or by platform.
  Every micro-batch rewrites the small result table from the state, so a
  late restatement of an earlier day updates that day, and a batch replayed
  after a restart writes the same table again instead of adding to it.

No watermark is set: feed rows carry only a day, restatements may arrive
weeks late, and the state is bounded by days × platforms, not by rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.metrics import money_sum, money_total, ratio
from spendlens.operators.unify import PLATFORMS, enrich_objectives, normalize, union_platforms
from spendlens.sources.schemas import FACT_COLUMNS, FACT_SCHEMA
from spendlens.sources.tables import FEED_TABLES, create_empty_table, is_folder, read_fact, table_path

FACT_PARTITIONS = ["date"]


@dataclass(frozen=True)
class FeedFolder:
    """A folder receiving one platform's feed files, and which file names belong to the feed."""

    table: str
    folder: str
    file_glob: str = "*.parquet"
    fmt: str = "parquet"


def feed_folders_of(spark: SparkSession, tables_dir: str) -> list[FeedFolder]:
    """The three feeds of a directory of ``<name>.parquet`` tables, each as a stream of its file or part files."""
    feeds = []
    for platform in PLATFORMS:
        path = table_path(tables_dir, platform.table)
        parts = FeedFolder(platform.table, path)
        feeds.append(parts if is_folder(spark, path) else FeedFolder(platform.table, tables_dir, f"{platform.table}.parquet"))
    return feeds


def read_feed_stream(
    spark: SparkSession, feed: FeedFolder, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of one feed folder, typed by the feed's declared schema."""
    schema = FEED_TABLES[feed.table]
    reader = spark.readStream.schema(schema).format(feed.fmt).option("pathGlobFilter", feed.file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(feed.folder).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def streaming_rows(spark: SparkSession, feeds: list[FeedFolder], max_files_per_trigger: int | None = None) -> DataFrame:
    """The untagged fact as a stream: every feed file's rows normalized and stacked."""
    by_table = {p.table: p for p in PLATFORMS}
    return union_platforms(*[normalize(read_feed_stream(spark, feed, max_files_per_trigger), by_table[feed.table]) for feed in feeds])


def streaming_fact(
    spark: SparkSession,
    feeds: list[FeedFolder],
    objectives: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The fact as a stream: every feed file's rows normalized, stacked and tagged."""
    return enrich_objectives(streaming_rows(spark, feeds, max_files_per_trigger), objectives)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query has processed what there is, and raise what made it fail."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_unified_ads_stream(
    spark: SparkSession,
    feeds: list[FeedFolder],
    objectives: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending fact rows of newly arrived feed files to the stored fact at ``target``.

    ``max_files_per_trigger`` cuts a backlog into several micro-batches, so a stop repeats only the last.
    """
    fact = streaming_fact(spark, feeds, objectives, max_files_per_trigger)
    writer = (
        fact.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*FACT_PARTITIONS)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(target)


def stream_unified_ads(
    spark: SparkSession, feeds: list[FeedFolder], objectives: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Process every feed file not yet processed, append its fact rows, and read the fact back.

    As long as no feed has delivered a file, the fact is empty and nothing is stored.
    """
    run_to_end(start_unified_ads_stream(spark, feeds, objectives, target, checkpoint))
    if not is_folder(spark, target):
        return spark.createDataFrame([], FACT_SCHEMA)
    return read_fact(spark, target).select(*FACT_COLUMNS)


def _replace_each_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format("parquet").save(target)

    return write


def start_running_totals(
    spark: SparkSession,
    feeds: list[FeedFolder],
    objectives: DataFrame,
    keys: list[str],
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep exact sums of cost, impressions and conversions per ``keys`` in the state store.

    The complete result (one row per key) is rewritten to ``target`` after
    every micro-batch; before the first one it is an empty table.
    """
    sums = streaming_fact(spark, feeds, objectives, max_files_per_trigger).groupBy(*keys).agg(
        money_sum("cost").alias("cost"),
        F.sum("impressions").alias("impressions"),
        F.sum("conversions").alias("conversions"),
    )
    if not is_folder(spark, target):
        create_empty_table(spark, target, sums.schema)
    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(_replace_each_batch(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_daily_spend_trend(
    spark: SparkSession, feeds: list[FeedFolder], objectives: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Daily cost per platform, kept current as feed files arrive; late rows update their own day."""
    run_to_end(start_running_totals(spark, feeds, objectives, ["date", "platform"], target, checkpoint))
    return (
        spark.read.parquet(target)
        .select("date", "platform", money_total("cost").alias("total_cost"))
        .orderBy("date", "platform")
    )


def stream_platform_totals(
    spark: SparkSession, feeds: list[FeedFolder], objectives: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Cost, impressions, conversions and blended CPA per platform, kept current as files arrive."""
    run_to_end(start_running_totals(spark, feeds, objectives, ["platform"], target, checkpoint))
    return (
        spark.read.parquet(target)
        .select(
            "platform",
            money_total("cost").alias("total_cost"),
            F.col("impressions").alias("total_impressions"),
            F.col("conversions").alias("total_conversions"),
            ratio("cost", "conversions", 1, 2).alias("blended_cpa"),
        )
        .orderBy("platform")
    )
