"""Typed scans of the inputs and full-refresh sinks for stored tables.

Every scan applies the declared schema, so a feed delivered in another file
format, or with extra columns, still yields exactly the declared columns and
types. Paths always come from the caller.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources.schemas import (
    FACEBOOK_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    GOOGLE_SCHEMA,
    OBJECTIVES_SCHEMA,
    TIKTOK_SCHEMA,
)
from spendlens.sources.versions import latest_version, read_version

FEED_TABLES = {
    "facebook_ads": FACEBOOK_SCHEMA,
    "google_ads": GOOGLE_SCHEMA,
    "tiktok_ads": TIKTOK_SCHEMA,
}
LOOKUP_TABLE = "campaign_objectives"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table in a directory of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any file system that Spark reads."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def scan(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Read one table with its declared schema; any Spark file format works."""
    reader = spark.read.schema(schema).format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def scan_facebook_ads(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Typed scan of the Facebook feed (ad sets, spend, reach and frequency)."""
    return scan(spark, path, FACEBOOK_SCHEMA, fmt, **options)


def scan_google_ads(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Typed scan of the Google feed (conversion value, reported CTR and CPC, quality score)."""
    return scan(spark, path, GOOGLE_SCHEMA, fmt, **options)


def scan_tiktok_ads(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Typed scan of the TikTok feed (watch quartiles and social counters)."""
    return scan(spark, path, TIKTOK_SCHEMA, fmt, **options)


def scan_campaign_objectives(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Typed scan of the campaign objective lookup."""
    return scan(spark, path, OBJECTIVES_SCHEMA, fmt, **options)


@dataclass(frozen=True)
class AdTables:
    """The four inputs of the fact: three platform feeds and the objective lookup."""

    facebook: DataFrame
    google: DataFrame
    tiktok: DataFrame
    objectives: DataFrame


def load_tables(spark: SparkSession, tables_dir: str) -> AdTables:
    """Scan the four input tables from a directory holding ``<name>.parquet`` tables."""
    return AdTables(
        facebook=scan_facebook_ads(spark, table_path(tables_dir, "facebook_ads")),
        google=scan_google_ads(spark, table_path(tables_dir, "google_ads")),
        tiktok=scan_tiktok_ads(spark, table_path(tables_dir, "tiktok_ads")),
        objectives=scan_campaign_objectives(spark, table_path(tables_dir, LOOKUP_TABLE)),
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a fresh folder of its own, which is
    then registered as its checkpoint folder; a cluster session without the
    setting is an error, since a machine-local folder is not visible to every
    executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="spendlens-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Use it for a small intermediate result that several later steps read,
    so none of them recomputes it from the large inputs; the lineage is cut
    at the checkpoint, so a lost executor does not recompute it either.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` at ``path`` as a full refresh: earlier contents are replaced, never added to.

    Never call this on a path the plan of ``df`` reads, since the overwrite
    removes the old files before the new ones are written.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def create_empty_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Create a typed table with no rows at ``path``, discarding earlier contents."""
    replace_table(spark.createDataFrame([], schema), path)
    return spark.read.schema(schema).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact, or one that a stream writes, in the declared column order."""
    if latest_version(spark, path):
        return read_version(spark, path, FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)

