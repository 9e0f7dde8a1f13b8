"""Compact the small files that polling creates in the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS, Feed
from civicmart.operators.combine import union_all
from civicmart.session import run_concurrently
from civicmart.sources.append_log import DATE_COLUMN, FILE_BYTES
from civicmart.sources.lake import Lake


def compact_raw(lake: Lake, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact every feed and report each date partition's resulting statistics and whether it was ``rewritten``."""

    def compact_feed(feed: Feed) -> DataFrame:
        rewritten_dates = lake.compact(feed, file_bytes)
        return (
            lake.raw_log(feed)
            .by_date("_metadata.file_path")
            .groupBy(F.lit(feed.name).alias("feed"), DATE_COLUMN)
            .agg(
                F.count("*").alias("snapshots"),
                F.sum(F.octet_length("raw_data")).alias("payload_bytes"),
                F.count_distinct("file_path").alias("files"),
            )
            .withColumn(
                "rewritten", F.col(DATE_COLUMN).cast("string").isin(rewritten_dates)
            )
        )

    return union_all(run_concurrently(lake.spark, compact_feed, FEEDS))
