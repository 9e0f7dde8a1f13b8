"""Jobs that train models on the tables in ``data_dir`` and return their predictions."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from civicmart.analytics.demand import count_daily_requests
from civicmart.analytics.places import extract_request_locations
from civicmart.feeds import WEATHER
from civicmart.learning import delays, intake, volume
from civicmart.learning.zones import assign_zones, fit_centroids
from civicmart.models.published import Models
from civicmart.sources.inputs import read_table

DELAY_CUTOFF = datetime(2026, 12, 27, tzinfo=UTC)
INTAKE_CUTOFF = datetime(2026, 12, 6, tzinfo=UTC)
FIRST_FORECAST_DAY = date(2026, 12, 27)


def predict_route_delay(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DELAY_CUTOFF,
    root: str | None = None,
) -> DataFrame:
    """Predict each route's mean hourly delay from calendar, weather and recent delay features."""
    models = Models(spark, data_dir, root)
    fact = models.table("fact_transit_performance")
    return delays.predict_delays(fact, models.staged(WEATHER), cutoff)


def predict_request_agency(
    spark: SparkSession, data_dir: str, cutoff: datetime = INTAKE_CUTOFF
) -> DataFrame:
    """Predict the responsible agency for each new service request."""
    return intake.predict_agency(
        read_table(spark, data_dir, "provider_requests"), cutoff
    )


def predict_slow_closure(
    spark: SparkSession, data_dir: str, cutoff: datetime = INTAKE_CUTOFF
) -> DataFrame:
    """Predict at intake the probability that a request will not be closed within three days."""
    return intake.predict_slow_closure(
        read_table(spark, data_dir, "provider_requests"), cutoff
    )


def forecast_incident_volume(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast daily request counts per neighborhood for the week starting on ``first_day``."""
    return volume.forecast_volume(
        count_daily_requests(read_table(spark, data_dir, "provider_requests")),
        first_day,
    )


def incident_service_zones(
    spark: SparkSession, data_dir: str, zones: int = 12
) -> DataFrame:
    """Cluster request locations into compact zones for crew placement."""
    points = extract_request_locations(read_table(spark, data_dir, "provider_requests"))
    return assign_zones(points, fit_centroids(points, zones)).drop(
        "latitude", "longitude"
    )
