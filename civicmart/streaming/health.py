"""Failure counts per feed over a one-hour sliding window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicmart.ingest.landing import REJECT_REASONS, validate_responses
from civicmart.session import setting
from civicmart.sources.folders import Folder
from civicmart.sources.stored import KeyedTable
from civicmart.streaming.runner import start_stream


def feed_health(
    responses: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count batch or streaming responses by validation outcome, per feed and sliding window."""
    outcomes = validate_responses(responses).select("feed", "fetched_at", "reason")
    return (
        outcomes.groupBy(
            "feed", F.window("fetched_at", window_duration, slide_duration)
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.isnull("reason")).alias("landed"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ),
        )
        .select(
            "feed",
            F.col("window.start").alias("window_start"),
            "responses",
            "landed",
            *REJECT_REASONS,
        )
    )


def start_health_monitor(
    table: KeyedTable,
    responses: DataFrame,
    checkpoint: Folder,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Stream ``feed_health`` counts into a table, upserting only the windows each micro-batch changed.

    The state is five counters per feed and quarter-hour, regardless of traffic. A window's total only
    increases, so the row with the most responses is the latest for that window.
    """
    # The state is too small to justify a state store, and its files, for each of a cluster's shuffle partitions.
    with setting(responses.sparkSession, "spark.sql.shuffle.partitions", "2"):
        return start_stream(
            feed_health(responses),
            lambda batch_df, _: table.upsert(batch_df),
            checkpoint,
            every,
            "update",
        )
