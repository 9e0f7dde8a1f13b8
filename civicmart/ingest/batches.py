"""Append batches of raw rows from external loaders, writing each batch atomically."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.feeds import FEED_NAMES, FEEDS
from civicmart.operators.combine import broadcast_if_small
from civicmart.session import materialize, run_concurrently
from civicmart.sources.inputs import RAW_COLUMNS
from civicmart.sources.lake import Lake

logger = logging.getLogger(__name__)

_BATCH_KEYS = ["batch_id", "feed"]


def validate_batches(incoming_rows: DataFrame) -> DataFrame:
    """Count the incoming, invalid and accepted rows in each batch.

    A row is invalid if a required field is null or its feed is unknown. Payload content is not validated.
    """
    has_missing_field = F.expr(
        " OR ".join(f"{column} IS NULL" for column in RAW_COLUMNS)
    )
    batch_stats = incoming_rows.groupBy(*_BATCH_KEYS).agg(
        F.count("*").alias("offered_rows"),
        F.count_if(has_missing_field | ~F.col("feed").isin(FEED_NAMES)).alias(
            "invalid_rows"
        ),
    )
    return batch_stats.withColumn(
        "stored_rows", F.expr("IF(invalid_rows = 0, offered_rows, 0)")
    )


def append_batches(
    lake: Lake, incoming_rows: DataFrame, load: str | None = None
) -> DataFrame:
    """Append the batches that have no invalid rows, and return the validation results for all batches.

    Each feed's valid batches are written as one load, so even millions of batches need only three writes.
    """
    batch_stats = materialize(validate_batches(incoming_rows))
    rejected_batches = batch_stats.filter("invalid_rows > 0").select(*_BATCH_KEYS)
    accepted_rows = incoming_rows.join(
        broadcast_if_small(rejected_batches), _BATCH_KEYS, "left_anti"
    )
    run_concurrently(
        lake.spark,
        lambda feed: lake.append(
            feed, accepted_rows.filter(accepted_rows.feed == feed.name), load
        ),
        FEEDS,
    )
    if count := rejected_batches.count():
        logger.warning(
            "%d batches were refused for a missing field or an unknown feed", count
        )
    return batch_stats
