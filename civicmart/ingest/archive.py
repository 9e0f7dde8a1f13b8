"""Export the raw layer as JSON Lines partitioned by feed and date, and restore it from an export."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS, Feed
from civicmart.operators.combine import missing_rows, union_labelled
from civicmart.session import configure, run_concurrently
from civicmart.sources.folders import Folder
from civicmart.sources.inputs import RAW_COLUMNS, RAW_SCHEMA
from civicmart.sources.lake import Lake

logger = logging.getLogger(__name__)

# Spark's default timestamp format truncates to milliseconds, which would change version ordering.
_JSONL_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "lineSep": "\n",
}


def write_archive(
    raw_tables: Mapping[Feed, DataFrame], archive_dir: str, compression: str = "none"
) -> None:
    """Append snapshots not yet archived to ``<archive_dir>/feed=<feed>/ingest_date=<date>``, one per line."""
    snapshots = union_labelled(
        "feed", {feed.name: df.select(*RAW_COLUMNS) for feed, df in raw_tables.items()}
    )
    if Folder(snapshots.sparkSession, archive_dir).names():
        snapshots = missing_rows(
            snapshots, read_archive(snapshots.sparkSession, archive_dir)
        )
    writer = snapshots.withColumn("ingest_date", F.to_date("ingested_at")).write.mode(
        "append"
    )
    writer.partitionBy("feed", "ingest_date").options(**_JSONL_OPTIONS).json(
        archive_dir, compression=compression
    )
    logger.info("The archive is in %s", archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read archived snapshots with their ``feed`` and ``ingest_date``, failing on any malformed line."""
    reader = configure(spark).read.schema(
        f"{RAW_SCHEMA}, feed string, ingest_date date"
    )
    return reader.options(
        **_JSONL_OPTIONS, mode="FAILFAST", maxStringLen=2**31 - 1
    ).json(archive_dir)


def restore_archive(lake: Lake, archive_dir: str) -> None:
    """Append archived rows missing from the raw tables. A row without a required field fails its feed's load."""
    snapshots = read_archive(lake.spark, archive_dir)
    run_concurrently(
        lake.spark,
        lambda feed: lake.top_up(feed, snapshots.filter(snapshots.feed == feed.name)),
        FEEDS,
    )


def compute_daily_volume(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute daily volume metrics per feed for reconciling two copies of the raw layer.

    Distinct payloads are counted by SHA-256 digest to avoid shuffling the payload text.
    """
    return (
        union_labelled("feed", {feed.name: df for feed, df in raw_tables.items()})
        .groupBy("feed", F.to_date("ingested_at").alias("ingest_date"))
        .agg(
            F.count("*").alias("snapshots"),
            F.count_distinct(F.sha2("raw_data", 256)).alias("distinct_payloads"),
            F.sum(F.octet_length("raw_data")).alias("payload_bytes"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
