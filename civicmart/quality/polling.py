"""Polling health metrics: missed polls, duplicate snapshots, retries and ingestion lag."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.feeds import Feed
from civicmart.functions.times import (
    truncate_to_hour,
    slot_number,
    slot_start,
    whole_intervals_between,
)
from civicmart.ingest.landing import validate_responses
from civicmart.models.warehouse import dim_date
from civicmart.operators.combine import union_labelled
from civicmart.session import materialize

# Lag buckets and their exclusive upper bounds in seconds. Any remaining lag is labelled "longer".
LAG_BANDS = {"early": 0, "under_15m": 900, "under_1h": 3_600, "under_1d": 86_400}


def poll_gaps(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each range of consecutive polling slots with no stored snapshot.

    The window partition has one row per covered slot, about 35,000 a year, regardless of snapshot count.
    """
    schedule = (feed.poll_every, feed.poll_offset)
    covered_slots = raw.select(
        F.lit(feed.name).alias("feed"),
        slot_number("ingested_at", *schedule).alias("slot"),
    )
    return (
        covered_slots.distinct()
        .withColumn(
            "next_slot", F.lead("slot").over(Window.partitionBy("feed").orderBy("slot"))
        )
        .filter("next_slot > slot + 1")
        .select(
            "feed",
            slot_start(F.col("slot") + 1, *schedule).alias("gap_start"),
            slot_start(F.col("next_slot"), *schedule).alias("gap_end"),
            (F.col("next_slot") - F.col("slot") - 1).alias("missed_slots"),
        )
    )


def hourly_load(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each feed's snapshots over an hourly date spine from the first delivery to the last.

    The result includes empty hours and hours beyond the end of the stored date dimension.
    """
    deliveries = union_labelled("feed", {feed.name: df for feed, df in raw.items()})
    feed_counts = [
        F.count_if(F.col("feed") == feed.name).alias(f"{feed.name}_snapshots")
        for feed in raw
    ]
    hourly = materialize(
        deliveries.groupBy(truncate_to_hour("ingested_at").alias("date_hour")).agg(
            *feed_counts
        )
    )
    start, end = hourly.selectExpr(
        "min(unix_seconds(date_hour))", "max(unix_seconds(date_hour))"
    ).first()
    bounds = (start, end) if start is not None else (0, -1)
    date_spine = dim_date(
        hourly.sparkSession,
        *(datetime.fromtimestamp(seconds, UTC) for seconds in bounds),
    )
    return date_spine.join(hourly, "date_hour", "left").fillna(0)


def count_duplicate_snapshots(raw: DataFrame) -> DataFrame:
    """Count new payloads, replays of earlier payloads and exact duplicate snapshots per day.

    Many ``replays`` indicate a stale feed; many ``copies`` indicate duplicate writes by a loader.
    """
    deliveries = raw.groupBy(
        F.sha2("raw_data", 256).alias("payload"), "ingested_at"
    ).count()
    is_first = F.col("is_first")
    return (
        _with_first_deliveries(deliveries, ["payload"], F.sum("count").alias("rows"))
        .groupBy(F.to_date("ingested_at").alias("ingest_date"))
        .agg(
            F.sum(F.when(~is_first, F.col("rows"))).alias("snapshots"),
            F.count_if(is_first).alias("new_payloads"),
            (F.count_if(~is_first) - F.count_if(is_first)).alias("replays"),
            F.sum(F.when(~is_first, F.col("rows") - 1)).alias("copies"),
        )
    )


def run_outcomes(responses: DataFrame) -> DataFrame:
    """Count runs per feed and day by outcome: first-attempt success, retry success, failure or duplicate landing."""
    is_valid = F.isnull("reason")
    runs = (
        validate_responses(responses)
        .groupBy("feed", "run_id")
        .agg(
            F.to_date(F.min("scheduled_at")).alias("run_date"),
            F.count("*").alias("attempts"),
            F.count_if(is_valid).alias("landings"),
            F.bool_or(is_valid & (F.col("attempt") == 1)).alias("first_try"),
        )
    )
    return runs.groupBy("feed", "run_date").agg(
        F.count("*").alias("runs"),
        F.sum("attempts").alias("attempts"),
        F.count_if("first_try").alias("first_try_runs"),
        F.count_if(~F.col("first_try") & (F.col("landings") > 0)).alias(
            "recovered_runs"
        ),
        F.count_if(F.col("landings") == 0).alias("failed_runs"),
        F.count_if(F.col("landings") > 1).alias("double_landed_runs"),
    )


def report_lateness(transit_versions: DataFrame) -> DataFrame:
    """Count first deliveries and redeliveries of trip reports per day and lag bucket."""
    report_keys = ["recorded_at", "trip_id"]
    deliveries = (
        transit_versions.filter("recorded_at IS NOT NULL")
        .select(*report_keys, "ingested_at")
        .distinct()
    )
    bucket = F.coalesce(
        *(F.when(F.col("lag") < limit, name) for name, limit in LAG_BANDS.items()),
        F.lit("longer"),
    )
    is_first = F.col("is_first")
    return (
        _with_first_deliveries(deliveries, report_keys)
        .withColumn(
            "lag",
            whole_intervals_between("recorded_at", "ingested_at", timedelta(seconds=1)),
        )
        .groupBy(
            F.to_date("ingested_at").alias("ingest_date"), bucket.alias("lag_band")
        )
        .agg(
            F.count_if(is_first).alias("first_deliveries"),
            (F.count_if(~is_first) - F.count_if(is_first)).alias("redeliveries"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def _with_first_deliveries(
    deliveries: DataFrame, keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Return each key's distinct deliveries plus an extra row for the earliest, flagged ``is_first``.

    Aggregating instead of ranking avoids sorting all deliveries of a frequently redelivered key
    in a single task.
    """
    return (
        deliveries.withColumn("delivery", F.col("ingested_at"))
        .groupingSets([[*keys, "delivery"], keys], *keys, "delivery")
        .agg(
            F.min("ingested_at").alias("ingested_at"),
            (F.grouping("delivery") == 1).alias("is_first"),
            *agg_exprs,
        )
    )
