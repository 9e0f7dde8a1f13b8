"""Staging models: the latest version of each forecast hour, stop update and service request.

Snapshots overlap, so a record is ingested many times. Deduplication keeps the entire row with the latest
``ingested_at``, including nulls, and breaks ties by the remaining columns in descending order. This is
idempotent and independent of snapshot order, so incremental loads and streams can be replayed safely.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from civicmart.feeds import INCIDENTS, TRANSIT, WEATHER, Feed
from civicmart.models.versions import (
    INCIDENT_FIELDS,
    WEATHER_MEASURES,
    incident_versions_sql,
    transit_versions_sql,
    weather_versions_sql,
)
from civicmart.operators.ranking import latest_per_key, version_rank_sql
from civicmart.session import configure, temporary_view
from civicmart.sources.inputs import read_raw
from civicmart.sources.lake import RAW, STAGING, Lake


@dataclass(frozen=True)
class StagingModel:
    """Defines how a feed's snapshots are flattened and deduplicated to one row per key.

    Versions whose ``required`` column is null are dropped. ``event_time`` names the event-time
    column, as opposed to ingestion time. ``shortcuts`` are optimization options for ``versions_sql``
    that prune only versions that deduplication would discard anyway.
    """

    feed: Feed
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    required: str
    event_time: str
    versions_sql: Callable[..., str]
    shortcuts: Mapping[str, bool] = field(default_factory=dict, compare=False)

    @property
    def name(self) -> str:
        return f"stg_{self.feed.name}"

    @property
    def admitted_name(self) -> str:
        """Name of the staging view that excludes quarantined snapshots. The view may not exist yet."""
        return f"admitted_{self.feed.name}"

    @property
    def mended_name(self) -> str:
        """Name of the staging view that repairs schema drift in the admitted snapshots. The view may not exist yet."""
        return f"mended_{self.feed.name}"

    @property
    def version_order(self) -> tuple[str, ...]:
        """Columns used to rank the versions of a key, in order of precedence."""
        return (
            "ingested_at",
            *(name for name in self.columns if name not in (*self.keys, "ingested_at")),
        )

    def build(self, raw_df: DataFrame) -> DataFrame:
        """Build the model from the given snapshots."""
        return self.latest(self.versions(raw_df, **self.shortcuts))

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Build the model from the feed's full history in ``data_dir``."""
        return self.build(read_raw(spark, data_dir, self.feed))

    def all_versions(self, raw_df: DataFrame, **options) -> DataFrame:
        """Return all record versions in the snapshots, unfiltered. ``options`` are passed to ``versions_sql``."""
        with temporary_view(raw_df) as view_name:
            return configure(raw_df.sparkSession).sql(
                self.versions_sql(view_name, **options)
            )

    def versions(self, raw_df: DataFrame, **options) -> DataFrame:
        """Return versions with a non-null ``required`` column, including superseded and duplicate ones."""
        return self.all_versions(raw_df, **options).filter(
            f"{self.required} IS NOT NULL"
        )

    def latest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version for each key."""
        return latest_per_key(
            versions_df.select(*self.columns), self.keys, self.version_order
        )

    def snapshots_in(self, lake: Lake) -> str:
        """Return the source relation's name, preferring the repaired view, then the admitted view, then raw."""
        views = (
            lake.name(STAGING, view)
            for view in (self.mended_name, self.admitted_name)
            if lake.has(STAGING, view)
        )
        return next(views, lake.name(RAW, self.feed.name))

    def admitted_in(self, lake: Lake) -> str:
        """Return the name of the admitted snapshots view, creating it as a pass-through view if it is missing."""
        if not lake.has(STAGING, self.admitted_name):
            lake.publish_view(
                self.admitted_name, f"SELECT * FROM {lake.name(RAW, self.feed.name)}"
            )
        return lake.name(STAGING, self.admitted_name)

    def publish(self, lake: Lake) -> DataFrame:
        """Publish the model as a staging view, so it also reflects snapshots appended later."""
        return lake.publish_view(self.name, self.view_sql(self.snapshots_in(lake)))

    def view_sql(self, raw_table: str) -> str:
        """Return the SQL that defines the model as a view over ``raw_table``."""
        return f"""
            SELECT {", ".join(self.columns)}
            FROM (
                SELECT *, {version_rank_sql(self.keys, self.version_order)} AS version_rank
                FROM ({self.versions_sql(raw_table, **self.shortcuts)})
                WHERE {self.required} IS NOT NULL
            )
            WHERE version_rank = 1
        """


STG_WEATHER = StagingModel(
    feed=WEATHER,
    columns=("recorded_at", *WEATHER_MEASURES, "ingested_at"),
    keys=("recorded_at",),
    required="recorded_at",
    event_time="recorded_at",
    versions_sql=weather_versions_sql,
    shortcuts={"skip_outdated": True},
)

STG_TRANSIT = StagingModel(
    feed=TRANSIT,
    columns=(
        "trip_id",
        "route_id",
        "stop_id",
        "arrival_delay_seconds",
        "departure_delay_seconds",
        "recorded_at",
        "ingested_at",
    ),
    # The timestamp comes first because Spark sorts fastest when the leading sort key has few ties.
    keys=("recorded_at", "trip_id", "stop_id"),
    required="trip_id",
    event_time="recorded_at",
    versions_sql=transit_versions_sql,
)

STG_INCIDENTS = StagingModel(
    feed=INCIDENTS,
    columns=(*INCIDENT_FIELDS, "ingested_at"),
    keys=("service_request_id",),
    required="service_request_id",
    event_time="requested_datetime",
    versions_sql=incident_versions_sql,
)

STAGING_MODELS = {
    model.feed: model for model in (STG_WEATHER, STG_TRANSIT, STG_INCIDENTS)
}


def trip_reports(snapshots_df: DataFrame) -> DataFrame:
    """Return the distinct report timestamps for each trip.

    Both columns are part of the staging key, so version ranking can be skipped.
    """
    versions_df = STG_TRANSIT.versions(snapshots_df, with_delays=False).filter(
        "recorded_at IS NOT NULL"
    )
    return versions_df.select("trip_id", "recorded_at").distinct()
