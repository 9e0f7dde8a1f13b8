"""Forecast accuracy and the impact of weather on transit and service requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.analytics.punctuality import (
    aggregate_hourly_delays,
    build_pooled_measures,
)
from civicmart.functions.json_sql import TEXT
from civicmart.functions.measures import is_on_time, rounded_percent
from civicmart.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    truncate_to_hour,
    whole_intervals_between,
)
from civicmart.functions.typed_sql import number
from civicmart.models.staging import STG_WEATHER
from civicmart.models.versions import forecast_hours_sql, forecast_sql
from civicmart.operators.ranking import latest_per_key
from civicmart.session import materialize

# Minimum hourly precipitation, in millimetres, classified as heavy rain.
HEAVY_RAIN_MM = 2.5


def compute_forecast_error(raw_weather: DataFrame) -> DataFrame:
    """Compute temperature forecast error (MAE and RMSE) by lead time.

    The ground truth for an hour is the mean current temperature of the snapshots ingested in that hour.
    """
    forecast = forecast_sql(current_weather={"temperature": TEXT})
    parsed = raw_weather.selectExpr("ingested_at", f"inline(array({forecast}))")
    # Prepend each snapshot's observation to its forecasts so the payload is parsed only once.
    hours = F.concat(
        F.array(truncate_to_hour("ingested_at")),
        F.coalesce(F.expr(forecast_hours_sql()), F.array()),
    )
    is_forecast = F.col("position") > 0
    observation = F.expr(number("current_weather.temperature"))
    temperature = F.when(
        is_forecast, F.get("hourly.temperature_2m", F.col("position") - 1)
    ).otherwise(observation)
    lead_hours = F.when(
        is_forecast,
        whole_intervals_between("ingested_at", "recorded_at", timedelta(hours=1)),
    )
    # Pollers mostly report identical values, so pre-aggregating reduces the data to materialize and join.
    value_counts = materialize(
        parsed.select("*", F.posexplode(hours).alias("position", "recorded_at"))
        .filter(
            temperature.isNotNull()
            & (~is_forecast | (F.col("recorded_at") > F.col("ingested_at")))
        )
        .groupBy(
            "recorded_at",
            lead_hours.alias("lead_hours"),
            temperature.alias("temperature_c"),
        )
        .count()
    )
    error = F.col("temperature_c") - F.col("observed_c")
    weight = F.col("count")
    observed_mean = (F.sum(weight * F.col("temperature_c")) / F.sum(weight)).alias(
        "observed_c"
    )
    return (
        value_counts.filter("lead_hours IS NOT NULL")
        .join(
            value_counts.filter("lead_hours IS NULL")
            .groupBy("recorded_at")
            .agg(observed_mean),
            "recorded_at",
        )
        .groupBy("lead_hours")
        .agg(
            F.sum(weight).alias("forecasts"),
            (F.sum(weight * F.abs(error)) / F.sum(weight)).alias("mean_abs_error_c"),
            F.sqrt(F.sum(weight * error * error) / F.sum(weight)).alias("rms_error_c"),
        )
    )


def aggregate_delay_by_rain(transit: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate delay and punctuality by route and rain category (dry, light, heavy or unknown)."""
    precipitation_mm = F.col("precipitation_mm")
    rain_category = (
        F.when(precipitation_mm.isNull(), "unknown")
        .when(precipitation_mm <= 0, "dry")
        .when(precipitation_mm < HEAVY_RAIN_MM, "light")
        .otherwise("heavy")
    )
    hourly = aggregate_hourly_delays(transit).join(
        _select_hourly_weather(weather), "date_hour", "left"
    )
    count, *delays = build_pooled_measures()
    return hourly.groupBy("route_id", rain_category.alias("rain")).agg(
        count, F.count("date_hour").alias("hours"), *delays
    )


def compute_rain_correlation(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between daily rainfall and request count for each service.

    Only days with 24 precipitation values and at least one request are included. The sums account for
    days on which a service had no requests, so those days do not need zero-filling.
    """
    daily_rain = (
        weather.groupBy(F.to_date("recorded_at").alias("date"))
        # Round so that equal daily totals stay equal regardless of floating-point summation order.
        .agg(
            F.round(F.sum("precipitation_mm"), 9).alias("rain"),
            F.count("precipitation_mm").alias("hours"),
        ).filter("hours = 24")
    )
    daily_counts = incidents.groupBy(
        F.to_date("requested_datetime").alias("date"), "service_name"
    ).count()
    counts_with_rain = materialize(daily_counts.join(daily_rain, "date"))
    num_days, mean_rain, rain_variance = (
        counts_with_rain.select("date", "rain")
        .distinct()
        .agg(
            F.count("*"),
            F.avg("rain"),
            F.when(F.min("rain") < F.max("rain"), F.var_pop("rain")),
        )
        .first()
    )
    exact_count = F.col("count").cast("decimal(14, 0)")
    scaled_count_variance = num_days * F.sum(exact_count * exact_count) - F.sum(
        exact_count
    ) * F.sum(exact_count)
    scaled_covariance = F.sum((F.col("rain") - F.lit(mean_rain)) * F.col("count"))
    correlation = F.try_divide(
        scaled_covariance,
        F.sqrt(scaled_count_variance.cast("double") * F.lit(rain_variance)),
    )
    return (
        counts_with_rain.filter("service_name IS NOT NULL")
        .groupBy("service_name")
        .agg(
            F.lit(num_days).cast("long").alias("days"),
            F.sum("count").alias("incident_count"),
            correlation.alias("correlation"),
        )
    )


def build_hourly_overview(
    weather: DataFrame, transit: DataFrame, incidents: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join weather, punctuality and new request counts for every hour present in any of the three feeds."""
    stop_update_count = F.count("arrival_delay_seconds")
    hourly_transit = transit.groupBy(
        truncate_to_hour("recorded_at").alias("date_hour")
    ).agg(
        stop_update_count.alias("stop_update_count"),
        F.count_distinct(
            F.when(F.isnotnull("arrival_delay_seconds"), F.col("trip_id"))
        ).alias("trip_count"),
        rounded_percent(F.count_if(is_on_time()), stop_update_count).alias(
            "on_time_pct"
        ),
    )
    hourly_incidents = incidents.groupBy(
        truncate_to_hour("requested_datetime").alias("date_hour")
    ).agg(F.count("*").alias("incident_count"))
    # A forecast that is not on the hour creates a row for that hour but contributes no weather values.
    is_on_the_hour = F.col("recorded_at") == truncate_to_hour("recorded_at")
    hourly_weather = weather.groupBy(
        truncate_to_hour("recorded_at").alias("date_hour")
    ).agg(
        *(
            F.max(F.when(is_on_the_hour, F.col(name))).alias(name)
            for name in ("temperature_c", "precipitation_mm")
        )
    )
    overview = hourly_weather.join(hourly_transit, "date_hour", "full").join(
        hourly_incidents, "date_hour", "full"
    )
    return (
        overview.filter("date_hour IS NOT NULL")
        .fillna(0, ["stop_update_count", "trip_count", "incident_count"])
        .join(calendar, "date_hour", "left")
        .select("date_hour", "is_rush_hour", *overview.columns[1:])
    )


def join_forecast_as_of_report(reports: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each trip report to the latest forecast for its hour, as of the report's timestamp.

    Report timestamps have second precision, so at most one version per second of the hour can match.
    Each such version gets a validity interval, which is exploded into minute buckets. The equi-join on
    minute then compares a report with at most 60 versions and avoids sorting the reports by hour.
    """
    hour_start = F.unix_seconds("recorded_at")
    known_from = F.greatest(
        hour_start, -floor_div(-F.unix_micros("ingested_at"), MICROS_PER_SECOND)
    )
    hourly_forecasts = forecasts.filter(hour_start % 3600 == 0)
    eligible_versions = hourly_forecasts.withColumn("known_from", known_from).filter(
        F.col("known_from") < hour_start + 3600
    )
    latest_versions = latest_per_key(
        eligible_versions, ["known_from"], STG_WEATHER.version_order
    )
    superseded_at = F.lead("known_from").over(
        Window.partitionBy("recorded_at").orderBy("known_from")
    )
    minute_buckets = F.sequence(
        floor_div(F.col("known_from"), 60), floor_div(F.col("known_until"), 60)
    )
    intervals = latest_versions.withColumn(
        "known_until", F.coalesce(superseded_at, hour_start + 3600) - 1
    ).select(
        F.explode(minute_buckets).alias("minute"),
        "known_from",
        "known_until",
        F.col("ingested_at").alias("forecast_ingested_at"),
        "temperature_c",
        "precipitation_mm",
    )
    report_ts = F.unix_seconds("recorded_at")
    join_condition = (floor_div(report_ts, 60) == F.col("minute")) & report_ts.between(
        F.col("known_from"), F.col("known_until")
    )
    return reports.join(intervals, join_condition, "left").drop(
        "minute", "known_from", "known_until"
    )


def _select_hourly_weather(weather: DataFrame) -> DataFrame:
    return weather.select(
        F.col("recorded_at").alias("date_hour"), "temperature_c", "precipitation_mm"
    )
