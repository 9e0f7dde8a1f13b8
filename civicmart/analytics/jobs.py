"""Reporting jobs over the tables in ``data_dir``. Pass ``root`` to read published models from a data lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from civicmart.analytics import (
    arrivals,
    demand,
    incidents,
    network,
    places,
    punctuality,
    sketches,
    star,
    weather,
)
from civicmart.feeds import INCIDENTS, TRANSIT, WEATHER
from civicmart.models.published import Models
from civicmart.models.staging import STG_TRANSIT, STG_WEATHER, trip_reports
from civicmart.sources.inputs import read_table
from civicmart.sources.lake import open_lake

DEFAULT_AS_OF = datetime(2026, 12, 20, 12, tzinfo=UTC)


def transit_star_lookup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join the hourly transit fact to the date and route dimensions."""
    models = Models(spark, data_dir, root)
    transit = models.staged(TRANSIT)
    fact = models.table("fact_transit_performance", transit)
    return star.join_transit_dimensions(
        fact, models.table("dim_date"), models.table("dim_route", transit)
    )


def rush_hour_punctuality(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute each route's rush-hour and off-peak punctuality on weekdays and weekends."""
    models = Models(spark, data_dir, root)
    return punctuality.aggregate_by_rush_hour(
        models.staged(TRANSIT), models.table("dim_date")
    )


def worst_stops_per_route(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the five stops with the highest mean delay on each route."""
    return punctuality.get_most_delayed_stops(
        Models(spark, data_dir, root).staged(TRANSIT)
    )


def route_rolling_punctuality(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute each route's daily and rolling seven-day punctuality."""
    return punctuality.compute_rolling_punctuality(
        Models(spark, data_dir, root).staged(TRANSIT)
    )


def route_delay_percentiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the exact p50, p90 and p99 arrival delay for each route."""
    return punctuality.compute_delay_percentiles(
        Models(spark, data_dir, root).staged(TRANSIT)
    )


def route_disruption_spells(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find periods of consecutive hours in which a route's on-time rate was below 50%."""
    return punctuality.find_disruption_periods(
        Models(spark, data_dir, root).table("fact_transit_performance")
    )


def stop_arrivals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest arrival prediction for each trip at each of its stops, per service day."""
    return arrivals.get_latest_arrivals(
        arrivals.extract_arrival_predictions(
            Models(spark, data_dir, root).snapshots(TRANSIT)
        )
    )


def segment_delay_gain(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the delay added or recovered between consecutive stops on each route."""
    return arrivals.compute_segment_delay_gain(stop_arrivals(spark, data_dir, root))


def stop_headways(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute headways and bunching counts per route, direction and stop."""
    return arrivals.headways(stop_arrivals(spark, data_dir, root))


def arrival_prediction_error(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the error of earlier arrival predictions against the final one, by route and lead time."""
    return arrivals.compute_prediction_error(
        arrivals.extract_arrival_predictions(
            Models(spark, data_dir, root).snapshots(TRANSIT)
        )
    )


def stop_network_components(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find the connected components of the stop network."""
    models = Models(spark, data_dir, root)
    # Trip and stop are part of the staging key, so skipping deduplication yields the same (trip, stop) pairs.
    return network.find_stop_components(
        STG_TRANSIT.versions(models.snapshots(TRANSIT), with_delays=False)
    )


def travel_time_from_busiest_stop(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the shortest in-vehicle travel time from the busiest stop to every reachable stop."""
    return network.compute_travel_times_from_busiest_stop(
        stop_arrivals(spark, data_dir, root)
    )


def incident_star_lookup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join the daily incident fact to the date and neighborhood dimensions."""
    models = Models(spark, data_dir, root)
    staged = models.staged(INCIDENTS)
    fact = models.table("fact_incident_trends", staged)
    return star.join_incident_dimensions(
        fact, models.table("dim_date"), models.table("dim_neighborhood", staged)
    )


def incident_status_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each request's status and responsible agency."""
    return incidents.build_status_history(
        Models(spark, data_dir, root).snapshots(INCIDENTS)
    )


def incident_resolution_hours(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the daily incident fact with resolution times derived from the snapshot history."""
    return incidents.build_trends_with_resolution(
        Models(spark, data_dir, root).snapshots(INCIDENTS)
    )


def incident_trends_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Return the as-of and current counts for daily incident fact rows restated after ``as_of``."""
    return incidents.find_restatements(
        Models(spark, data_dir, root).snapshots(INCIDENTS), as_of
    )


def incident_weekly_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Roll up the daily incident fact by week, with neighborhood and week subtotals and a grand total."""
    return incidents.build_weekly_rollup(
        Models(spark, data_dir, root).table("fact_incident_trends")
    )


def top_services_per_neighborhood(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each neighborhood's three most requested services, with their local and citywide shares."""
    return incidents.get_top_services(Models(spark, data_dir, root).staged(INCIDENTS))


def incident_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day backlog of open requests in each neighborhood."""
    return demand.compute_daily_backlog(
        read_table(spark, data_dir, "provider_requests")
    )


def incident_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each neighborhood's daily request count relative to the previous four weeks."""
    return demand.detect_spikes(read_table(spark, data_dir, "provider_requests"))


def nearest_neighborhood(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find the nearest neighborhood centroid for requests that the fact tables exclude for a null neighborhood."""
    models = Models(spark, data_dir, root)
    staged = models.staged(INCIDENTS)
    return places.find_nearest_neighborhoods(
        staged, models.table("dim_neighborhood", staged)
    )


def duplicate_report_groups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group service requests that are likely duplicate reports of the same issue."""
    return places.group_duplicate_requests(
        Models(spark, data_dir, root).staged(INCIDENTS)
    )


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect contiguous areas with a high density of service requests."""
    return places.detect_hotspots(
        places.extract_request_locations(
            read_table(spark, data_dir, "provider_requests")
        )
    )


def forecast_error_by_lead(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the temperature forecast error by lead time."""
    return weather.compute_forecast_error(
        Models(spark, data_dir, root).snapshots(WEATHER)
    )


def delay_by_weather(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute each route's delay and punctuality in dry hours, light rain and heavy rain."""
    models = Models(spark, data_dir, root)
    return weather.aggregate_delay_by_rain(
        models.staged(TRANSIT), models.staged(WEATHER)
    )


def rain_incident_correlation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the correlation between rain and daily request counts for each service."""
    models = Models(spark, data_dir, root)
    return weather.compute_rain_correlation(
        models.staged(INCIDENTS), models.staged(WEATHER)
    )


def city_hourly_overview(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build an hourly overview of weather, transit punctuality and new service requests."""
    models = Models(spark, data_dir, root)
    staged = map(models.staged, (WEATHER, TRANSIT, INCIDENTS))
    return weather.build_hourly_overview(*staged, models.table("dim_date"))


def transit_forecast_as_of(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join each trip report to the latest forecast for its hour as of the report time."""
    models = Models(spark, data_dir, root)
    reports = trip_reports(models.snapshots(TRANSIT))
    return weather.join_forecast_as_of_report(
        reports, STG_WEATHER.versions(models.snapshots(WEATHER))
    )


def approx_trip_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish sketches per route and day, then merge them to estimate distinct trips and stops per week."""
    daily_sketches = sketches.daily_route_sketches(STG_TRANSIT.load(spark, data_dir))
    published_sketches = open_lake(spark, root, feeds=[]).publish_table(
        "daily_route_sketches", daily_sketches
    )
    return sketches.estimate_distinct_trips_and_stops(published_sketches)


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate the p50, p90 and p95 arrival delay at each stop."""
    return sketches.estimate_stop_delay_quantiles(
        Models(spark, data_dir, root).staged(TRANSIT)
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for a disproportionate share of service requests."""
    return sketches.find_frequent_addresses(
        read_table(spark, data_dir, "provider_requests")
    )
