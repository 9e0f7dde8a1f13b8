"""Jobs that publish and return a single model, or return a staging model's version history.

Each job reads the raw tables in ``data_dir`` in place. Pass ``root`` to publish to a persistent lake.
"""

from pyspark.sql import DataFrame, SparkSession

from civicmart.models.staging import (
    STG_INCIDENTS,
    STG_TRANSIT,
    STG_WEATHER,
    StagingModel,
)
from civicmart.models.warehouse import TABLES_BY_FEED
from civicmart.sources.inputs import read_raw
from civicmart.sources.lake import open_lake


def stg_weather(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the staging view with the latest forecast for each hour."""
    return _publish_view(spark, data_dir, root, STG_WEATHER)


def stg_transit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the staging view with the latest update for each trip, stop and report time."""
    return _publish_view(spark, data_dir, root, STG_TRANSIT)


def stg_incidents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the staging view with the latest version of each service request."""
    return _publish_view(spark, data_dir, root, STG_INCIDENTS)


def dim_route(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the route dimension, with each route's first-seen and last-seen timestamps."""
    return _publish_table(spark, data_dir, root, STG_TRANSIT, "dim_route")


def dim_stop(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the stop dimension, with each stop's most frequent route and first-seen and last-seen timestamps."""
    return _publish_table(spark, data_dir, root, STG_TRANSIT, "dim_stop")


def dim_neighborhood(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the neighborhood dimension, with each neighborhood's centroid and request count."""
    return _publish_table(spark, data_dir, root, STG_INCIDENTS, "dim_neighborhood")


def fact_transit_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the hourly fact table of delay and on-time performance per route."""
    return _publish_table(
        spark, data_dir, root, STG_TRANSIT, "fact_transit_performance"
    )


def fact_incident_trends(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the daily fact table of total, open and closed requests per neighborhood and service."""
    return _publish_table(spark, data_dir, root, STG_INCIDENTS, "fact_incident_trends")


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested forecasts for each hour, including superseded versions."""
    return _read_version_history(spark, data_dir, STG_WEATHER)


def stop_update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested versions of each stop update, including duplicates and corrections."""
    return _read_version_history(spark, data_dir, STG_TRANSIT)


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested versions of each service request."""
    return _read_version_history(spark, data_dir, STG_INCIDENTS)


def _publish_view(
    spark: SparkSession, data_dir: str, root: str | None, model: StagingModel
) -> DataFrame:
    return model.publish(open_lake(spark, root, raw_dir=data_dir, feeds=[model.feed]))


def _publish_table(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    model: StagingModel,
    table: str,
) -> DataFrame:
    lake = open_lake(spark, root, raw_dir=data_dir, feeds=[model.feed])
    staged_df = model.build(spark.table(model.snapshots_in(lake)))
    return lake.publish_table(table, TABLES_BY_FEED[model.feed][table](staged_df))


def _read_version_history(
    spark: SparkSession, data_dir: str, model: StagingModel
) -> DataFrame:
    return model.versions(read_raw(spark, data_dir, model.feed)).select(*model.columns)
