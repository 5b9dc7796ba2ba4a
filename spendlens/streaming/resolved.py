"""The fact at its stated grain, kept current while feed files arrive.

The stored fact itself is the state: the deliveries of a micro-batch are compared with the stored rows of
their days, and the better one of each key stays. Only those days are read and written, and readers
switch to the new version in one step. As the comparison is a total order, files may arrive late, in any
order or twice, and a batch repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators.restatements import UNTAGGED, latest_deliveries, with_single_tags
from spendlens.sources.schemas import FACT_SCHEMA
from spendlens.sources.versions import folder_value, latest_version, read_version, write_version
from spendlens.streaming.feeds import FeedFolder, run_to_end, streaming_rows


def merge_deliveries(rows: DataFrame, objectives: DataFrame, target: str) -> None:
    """Put untagged fact rows into the resolved fact at ``target``; each replaces a stored row that it outranks.

    All rows of the days concerned get their tags anew from ``objectives``. ``rows`` is read twice, first for its days
    alone, so nothing but the fact is written.
    """
    days = {r.day for r in rows.select(folder_value("date").alias("day")).distinct().collect()}
    if days:
        stored = read_version(rows.sparkSession, target, FACT_SCHEMA).where(folder_value("date").isin(*days)).select(*UNTAGGED)
        merged = with_single_tags(latest_deliveries(stored.unionByName(rows)), objectives)
        write_version(merged, target, "date", keep=lambda day: day not in days)


def start_resolved_fact_stream(
    spark: SparkSession, feeds: list[FeedFolder], objectives: DataFrame, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start merging every feed file not yet processed into the resolved fact at ``target``."""
    return (
        streaming_rows(spark, feeds, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, _: merge_deliveries(batch, objectives, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_resolved_fact(spark: SparkSession, feeds: list[FeedFolder], objectives: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Process every feed file not yet processed and read the resolved fact back; empty until a file has arrived."""
    run_to_end(start_resolved_fact_stream(spark, feeds, objectives, target, checkpoint))
    return read_version(spark, target, FACT_SCHEMA) if latest_version(spark, target) else spark.createDataFrame([], FACT_SCHEMA)
