"""Jobs that read the tables in ``data_dir`` as streams and return the table they maintain.

By default a job processes all available data and stops. Rerun it with the same ``root`` to process
only new files, or pass ``every`` as a trigger interval to keep it running. Jobs that read the same feed
share its staging table, so run them sequentially on a given root, or run ``stream_live_tables`` for all.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS
from civicmart.models.staging import (
    STAGING_MODELS,
    STG_INCIDENTS,
    STG_TRANSIT,
    STG_WEATHER,
    StagingModel,
)
from civicmart.operators.combine import union_labelled
from civicmart.plans.incremental import LiveTables
from civicmart.session import materialize
from civicmart.sources.inputs import raw_name, stream_table
from civicmart.sources.lake import RAW, open_lake
from civicmart.streaming.health import start_health_monitor
from civicmart.streaming.landing import start_landing
from civicmart.streaming.runner import start_stream
from civicmart.streaming.trip_runs import update_trip_runs


def stream_land_responses(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Ingest the responses of all feeds exactly once, and return the rows of the raw tables."""
    lake = open_lake(spark, root)
    start_landing(
        lake, stream_table(spark, data_dir, "feed_responses"), every
    ).awaitTermination()
    return union_labelled(
        "feed", {feed.name: lake.read(RAW, feed.name) for feed in FEEDS}
    )


def stream_stg_weather(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert the latest forecast for each hour from overlapping snapshots, which may arrive out of order."""
    live = LiveTables(spark, root)
    _run_incremental_stream(live, "stg_weather", data_dir, every, [STG_WEATHER])
    return live.staging(STG_WEATHER).read()


def stream_stg_transit(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert stop updates as new, duplicate and corrected reports arrive."""
    live = LiveTables(spark, root)
    _run_incremental_stream(live, "stg_transit", data_dir, every, [STG_TRANSIT])
    return live.staging(STG_TRANSIT).read()


def stream_stg_incidents(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert the latest version of each service request from snapshots, which may arrive out of order."""
    live = LiveTables(spark, root)
    _run_incremental_stream(live, "stg_incidents", data_dir, every, [STG_INCIDENTS])
    return live.staging(STG_INCIDENTS).read()


def stream_fact_transit_performance(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain hourly on-time performance per route, accounting for late reports and corrections."""
    live = LiveTables(spark, root)
    _run_incremental_stream(
        live, "transit_fact", data_dir, every, [STG_TRANSIT], live.refresh_transit_fact
    )
    return live.transit_fact.read()


def stream_fact_incident_trends(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain daily open and closed counts as requests close, reopen or move between groups."""
    live = LiveTables(spark, root)
    _run_incremental_stream(
        live,
        "incident_fact",
        data_dir,
        every,
        [STG_INCIDENTS],
        live.refresh_incident_fact,
    )
    return live.incident_fact.read()


def stream_dim_stop(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the stop dimension, including each stop's primary route, from the transit stream."""
    live = LiveTables(spark, root)
    _run_incremental_stream(
        live, "stops", data_dir, every, [STG_TRANSIT], live.refresh_stops
    )
    return live.dimension("dim_stop").read()


def stream_route_weather(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain hourly route performance joined with each hour's latest weather, from both streams."""
    live = LiveTables(spark, root)
    _run_incremental_stream(
        live,
        "route_weather",
        data_dir,
        every,
        [STG_TRANSIT, STG_WEATHER],
        live.refresh_route_weather,
    )
    return live.route_weather.read()


def stream_live_tables(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain all feed-derived models and the route weather table in one stream, and return their row counts."""
    live = LiveTables(spark, root)
    models = list(STAGING_MODELS.values())
    fact_refreshes = (live.refresh_route_weather, live.refresh_incident_fact)
    dimension_refreshes = (
        live.refresh_routes,
        live.refresh_stops,
        live.refresh_neighborhoods,
    )
    _run_incremental_stream(
        live, "all", data_dir, every, models, *fact_refreshes, *dimension_refreshes
    )
    tables = [
        *map(live.staging, models),
        live.transit_fact,
        live.incident_fact,
        live.route_weather,
    ]
    tables += map(live.dimension, ("dim_route", "dim_stop", "dim_neighborhood"))
    return union_labelled(
        "model",
        {
            table.name: table.read().agg(F.count("*").alias("row_count"))
            for table in tables
        },
    )


def stream_trip_runs(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of trip runs by sessionizing each trip's reports with a maximum gap of 30 minutes."""
    live = LiveTables(spark, root)
    reports = live.keyed("trip_reports", "recorded_at", ["recorded_at", "trip_id"])
    runs = live.dated("trip_runs", "first_report")
    snapshots = stream_table(spark, data_dir, "raw_transit")
    checkpoint = live.folder / "progress/trip_runs"
    start_stream(
        snapshots,
        lambda batch_df, _: update_trip_runs(reports, runs, batch_df),
        checkpoint,
        every,
    ).awaitTermination()
    return runs.read()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain counts of each feed's landed and rejected responses over a one-hour sliding window."""
    live = LiveTables(spark, root)
    table = live.keyed(
        "feed_health", "window_start", ["feed", "window_start"], order=["responses"]
    )
    responses = stream_table(spark, data_dir, "feed_responses")
    start_health_monitor(
        table, responses, live.folder / "progress/feed_health", every
    ).awaitTermination()
    return table.read()


def _run_incremental_stream(
    live: LiveTables,
    name: str,
    data_dir: str,
    every: timedelta | None,
    models: Sequence[StagingModel],
    *refreshes: Callable[[], None],
) -> None:
    """Stage each micro-batch of the models' snapshots and run the refreshes, blocking until the stream terminates."""

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        if len(models) > 1:
            # Filters are not pushed down to a micro-batch's scans, so each model would otherwise reread all feeds.
            batch_df = materialize(batch_df, partition_by="feed")
        for model in models:
            live.stage(model, batch_df.filter(F.col("feed") == model.feed.name))
        for refresh in refreshes:
            refresh()

    streams = {
        model.feed.name: stream_table(live.folder.spark, data_dir, raw_name(model.feed))
        for model in models
    }
    checkpoint = live.folder / f"progress/{name}"
    start_stream(
        union_labelled("feed", streams), apply_batch, checkpoint, every
    ).awaitTermination()
