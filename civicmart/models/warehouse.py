"""The star schema: four dimensions and two fact tables, built from the staging models.

IDs and names are not normalized, so values that differ in case, padding or leading zeros are distinct members.
"""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.feeds import INCIDENTS, TRANSIT, WEATHER, Feed
from civicmart.functions.measures import in_ranges, is_closed, on_time_pct
from civicmart.functions.times import truncate_to_hour
from civicmart.operators.ranking import most_frequent
from civicmart.operators.sequences import time_spine
from civicmart.session import configure

# Date dimension range, and the morning and evening rush hours. All bounds are inclusive.
CALENDAR_START = datetime(2024, 1, 1, 0, tzinfo=UTC)
CALENDAR_END = datetime(2026, 12, 31, 23, tzinfo=UTC)
RUSH_HOURS = ((7, 9), (16, 19))


def calendar_attributes(timestamp: Column) -> dict[str, Column]:
    """Derive calendar attributes from a timestamp. Days of the week are numbered 1 (Monday) to 7 (Sunday)."""
    weekday = F.weekday(timestamp) + 1
    return {
        "date": F.to_date(timestamp),
        "hour": F.hour(timestamp).cast("long"),
        "day_of_week": F.date_format(timestamp, "EEEE"),
        "day_of_week_num": weekday.cast("long"),
        "is_weekend": weekday >= 6,
        "month": F.month(timestamp).cast("long"),
        "year": F.year(timestamp).cast("long"),
        "is_rush_hour": in_ranges(F.hour(timestamp), RUSH_HOURS),
    }


def dim_date(
    spark: SparkSession,
    start: datetime = CALENDAR_START,
    end: datetime = CALENDAR_END,
    zone: str = "UTC",
) -> DataFrame:
    """Build the hourly date dimension, with attributes in time zone ``zone``. Rush hours also apply on weekends."""
    hours_df = time_spine(configure(spark), start, end, timedelta(hours=1), "date_hour")
    return hours_df.withColumns(
        calendar_attributes(F.from_utc_timestamp("date_hour", zone))
    )


def dim_route(transit: DataFrame, *also_by: Column) -> DataFrame:
    """Build the route dimension, with each route's first-seen and last-seen timestamps."""
    return (
        transit.filter("route_id IS NOT NULL")
        .groupBy("route_id", *also_by)
        .agg(*_first_and_last_seen())
    )


def dim_stop(transit: DataFrame) -> DataFrame:
    """Build the stop dimension, with each stop's most frequent route and first-seen and last-seen timestamps."""
    return build_stop_dimension(stop_sightings(transit))


def stop_sightings(transit: DataFrame, *also_by: Column) -> DataFrame:
    """Compute mergeable partial aggregates per stop and route: row count, and first-seen and last-seen timestamps."""
    grouped = transit.filter("stop_id IS NOT NULL").groupBy(
        "stop_id", "route_id", *also_by
    )
    return grouped.agg(F.count("*").alias("sightings"), *_first_and_last_seen())


def build_stop_dimension(sightings_df: DataFrame) -> DataFrame:
    """Build the stop dimension from ``stop_sightings`` output, which must have one row per stop and route."""
    return sightings_df.groupBy("stop_id").agg(
        most_frequent("route_id", "sightings").alias("route_id"),
        *merge_first_and_last_seen()
    )


def merge_first_and_last_seen() -> list[Column]:
    """Return expressions that merge ``first_seen`` and ``last_seen`` across partial aggregates."""
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def dim_neighborhood(incidents: DataFrame) -> DataFrame:
    """Build the neighborhood dimension, with the centroid and count of each neighborhood's requests."""
    return (
        incidents.filter("neighborhood IS NOT NULL")
        .groupBy("neighborhood")
        .agg(
            F.avg("latitude").alias("avg_latitude"),
            F.avg("longitude").alias("avg_longitude"),
            F.count("*").alias("incident_count"),
        )
    )


def fact_transit_performance(transit: DataFrame) -> DataFrame:
    """Aggregate delay and on-time performance by hour and route, excluding stop updates with a null arrival delay."""
    return (
        transit.filter("arrival_delay_seconds IS NOT NULL")
        .groupBy(truncate_to_hour("recorded_at").alias("date_hour"), "route_id")
        .agg(
            F.avg("arrival_delay_seconds").alias("avg_delay_seconds"),
            F.max("arrival_delay_seconds").alias("max_delay_seconds"),
            F.count_distinct("trip_id").alias("trip_count"),
            F.count("*").alias("stop_update_count"),
            on_time_pct(),
        )
    )


def fact_incident_trends(
    incidents: DataFrame, resolution_hours: Column | None = None
) -> DataFrame:
    """Count total, open and closed requests by day, neighborhood and service.

    A request with a null status is neither open nor closed. The feed has no closing timestamp, so
    ``avg_resolution_hours`` is null unless the caller supplies each request's ``resolution_hours``.
    """
    avg_resolution = (
        F.lit(None).cast("double")
        if resolution_hours is None
        else F.avg(resolution_hours)
    )
    return (
        incidents.filter("neighborhood IS NOT NULL")
        .groupBy(
            F.to_date("requested_datetime").alias("date"),
            "neighborhood",
            "service_name",
        )
        .agg(
            F.count("*").alias("incident_count"),
            avg_resolution.alias("avg_resolution_hours"),
            F.count_if(~is_closed()).alias("open_count"),
            F.count_if(is_closed()).alias("closed_count"),
        )
    )


def _first_and_last_seen() -> list[Column]:
    return [
        F.min("recorded_at").alias("first_seen"),
        F.max("recorded_at").alias("last_seen"),
    ]


# Builders for the tables derived from each feed's staging model.
TABLES_BY_FEED: dict[Feed, dict[str, Callable[[DataFrame], DataFrame]]] = {
    WEATHER: {},
    TRANSIT: {
        "dim_route": dim_route,
        "dim_stop": dim_stop,
        "fact_transit_performance": fact_transit_performance,
    },
    INCIDENTS: {
        "dim_neighborhood": dim_neighborhood,
        "fact_incident_trends": fact_incident_trends,
    },
}
