"""Incrementally update staging, dimension and fact tables from new snapshots without rereading the history.

Staging is partitioned by event date, and each incremental batch adds only its own rows. Derived
tables are recomputed for the affected days rather than adjusted in place, which is the only way for
a correction to lower a maximum or an exact distinct count.

Every step is safe to retry. Upserts are idempotent, because duplicates do not change the latest
version of a key. Each derived table records which version of its inputs it reflects, so a run
interrupted between two tables catches up on the next batch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.models import warehouse
from civicmart.models.staging import (
    STG_INCIDENTS,
    STG_TRANSIT,
    STG_WEATHER,
    StagingModel,
)
from civicmart.models.warehouse import merge_first_and_last_seen
from civicmart.session import configure, scratch_folder
from civicmart.sources.folders import Folder
from civicmart.sources.stored import DatedTable, KeyedTable, FullRefreshTable

_COORDINATE_COLUMNS = ("latitude", "longitude")


class LiveTables:
    """The incrementally maintained tables under ``<root>/live``, or in a new scratch folder if no root is given.

    ``stage`` ingests new snapshots, and each ``refresh_`` method then updates one table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.folder = Folder(configure(spark), root or scratch_folder(spark)) / "live"

    def dated(self, name: str, time_column: str) -> DatedTable:
        """Return a date-partitioned table."""
        return DatedTable(self.folder / name, time_column)

    def keyed(
        self,
        name: str,
        time_column: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a date-partitioned table that supports upserts."""
        return KeyedTable(self.folder / name, time_column, keys, order)

    def staging(self, model: StagingModel) -> KeyedTable:
        """Return the table that stores a staging model."""
        return self.keyed(model.name, model.event_time, model.keys, model.version_order)

    @property
    def transit_fact(self) -> DatedTable:
        """The hourly transit fact table."""
        return self.dated("fact_transit_performance", "date_hour")

    @property
    def incident_fact(self) -> DatedTable:
        """The daily incident fact table."""
        return self.dated("fact_incident_trends", "date")

    @property
    def route_weather(self) -> DatedTable:
        """Hourly route performance joined with that hour's weather."""
        return self.dated("route_weather", "date_hour")

    def dimension(self, name: str) -> FullRefreshTable:
        """Return a dimension table. It depends on the full history, so it is aggregated from small daily summaries."""
        return FullRefreshTable(self.folder / name)

    def stage(self, model: StagingModel, snapshots: DataFrame) -> None:
        """Upsert the records from new snapshots into staging. Late-arriving older versions have no effect."""
        self.staging(model).upsert(model.build(snapshots))

    def refresh_transit_fact(self) -> None:
        """Recompute the hourly transit fact for the days on which staging has changed."""
        refresh_changed_partitions(
            self.transit_fact,
            warehouse.fact_transit_performance,
            self.staging(STG_TRANSIT),
        )

    def refresh_incident_fact(self) -> None:
        """Recompute the daily incident fact for the days with added, updated or removed requests."""
        refresh_changed_partitions(
            self.incident_fact,
            warehouse.fact_incident_trends,
            self.staging(STG_INCIDENTS),
        )

    def refresh_route_weather(self) -> None:
        """Recompute the join of hourly route performance and weather for the days on which either has changed."""
        self.refresh_transit_fact()
        refresh_changed_partitions(
            self.route_weather,
            _with_hourly_weather,
            self.transit_fact,
            self.staging(STG_WEATHER),
        )

    def refresh_stops(self) -> None:
        """Recompute the stop dimension."""
        daily = self._daily("stop_sightings", STG_TRANSIT, warehouse.stop_sightings)
        totals = daily.groupBy("stop_id", "route_id").agg(
            F.sum("sightings").alias("sightings"), *merge_first_and_last_seen()
        )
        self.dimension("dim_stop").replace(warehouse.build_stop_dimension(totals))

    def refresh_routes(self) -> None:
        """Recompute the route dimension."""
        daily = self._daily("route_sightings", STG_TRANSIT, warehouse.dim_route)
        self.dimension("dim_route").replace(
            daily.groupBy("route_id").agg(*merge_first_and_last_seen())
        )

    def refresh_neighborhoods(self) -> None:
        """Recompute the neighborhood dimension."""
        daily = self._daily("neighborhood_sums", STG_INCIDENTS, _neighborhood_sums)
        means = (
            F.expr(f"try_divide(sum({axis}_sum), sum({axis}_count)) AS avg_{axis}")
            for axis in _COORDINATE_COLUMNS
        )
        incident_count = F.sum("incident_count").alias("incident_count")
        self.dimension("dim_neighborhood").replace(
            daily.groupBy("neighborhood").agg(*means, incident_count)
        )

    def _daily(
        self,
        name: str,
        model: StagingModel,
        summarize: Callable[[DataFrame, Column], DataFrame],
    ) -> DataFrame:
        """Refresh and return a staging table's daily summary. ``summarize`` also receives the date to group by."""
        table = self.dated(name, "date")
        date = F.to_date(model.event_time).alias("date")
        refresh_changed_partitions(
            table, lambda staged: summarize(staged, date), self.staging(model)
        )
        return table.read()


def refresh_changed_partitions(
    target: DatedTable, transform: Callable[..., DataFrame], *sources: DatedTable
) -> None:
    """Recompute the date partitions that changed in any source, dropping those that end up empty.

    ``transform`` receives those partitions of each source and must not move rows to another date.
    """
    stale_days = set().union(*map(target.days_behind, sources))
    if stale_days or not target.exists():
        target.replace_days(
            transform(*(source.read(stale_days) for source in sources)),
            stale_days,
            sources,
        )


def _neighborhood_sums(incidents: DataFrame, date: Column) -> DataFrame:
    aggs = (
        F.expr(f"{func}({axis}) AS {axis}_{func}")
        for axis in _COORDINATE_COLUMNS
        for func in ("sum", "count")
    )
    grouped = incidents.filter("neighborhood IS NOT NULL").groupBy("neighborhood", date)
    return grouped.agg(*aggs, F.count("*").alias("incident_count"))


def _with_hourly_weather(performance: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join each transit fact row to the forecast for its hour."""
    forecasts = weather.select(
        F.col("recorded_at").alias("date_hour"), "temperature_c", "precipitation_mm"
    )
    hourly = performance.select(
        "date_hour", "route_id", "avg_delay_seconds", "stop_update_count", "on_time_pct"
    )
    return hourly.join(forecasts, "date_hour", "left")
