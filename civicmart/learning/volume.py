"""Forecast daily service request counts per neighborhood."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.session import materialize

logger = logging.getLogger(__name__)

# Half-life of the exponential weights used to estimate a neighborhood's level.
HALF_LIFE_DAYS = 42
BASELINE_DAYS = 28


def compute_weekday_factors(history: DataFrame, first_day: date) -> list[float]:
    """Return citywide day-of-week seasonality factors relative to the daily mean, Monday first.

    Only complete weeks are used, so that all weekdays are equally represented.
    """
    history_days = (
        history.agg(F.date_diff(F.lit(first_day), F.min("date"))).first()[0] or 0
    )
    complete_weeks = history.filter(
        F.date_diff(F.lit(first_day), "date") <= history_days // 7 * 7
    )
    counts = dict(
        complete_weeks.groupBy(F.weekday("date")).agg(F.sum("incident_count")).collect()
    )
    smoothed = [counts.get(weekday, 0) + 1 for weekday in range(7)]
    return [7 * count / sum(smoothed) for count in smoothed]


def forecast_volume(
    daily_counts: DataFrame, first_day: date, horizon_days: int = 7
) -> DataFrame:
    """Return forecast and actual counts for ``horizon_days`` from ``first_day``, fit on earlier dates only.

    Each forecast is the neighborhood's level times the weekday factor. The level is an
    exponentially weighted mean that treats missing days as zero.
    """
    counts = materialize(daily_counts)
    history = counts.filter(F.col("date") < F.lit(first_day))
    factor = F.lit(compute_weekday_factors(history, first_day))[F.weekday("date")]

    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    age = F.date_diff(F.lit(first_day), "date")
    weighted_sum = F.sum(F.pow(F.lit(decay), age - 1) * F.col("incident_count"))
    # Sum the weights of all days since the neighborhood's first request as a geometric series.
    total_weight = (1 - F.pow(F.lit(decay), F.greatest(F.max(age), F.lit(7)))) / (
        1 - decay
    )
    levels = history.groupBy("neighborhood").agg(
        (weighted_sum / total_weight).alias("level"),
        (
            F.sum(F.when(age <= BASELINE_DAYS, F.col("incident_count")).otherwise(0))
            / BASELINE_DAYS
        ).alias("baseline"),
    )
    dates = F.lit(
        [first_day + timedelta(days=offset) for offset in range(horizon_days)]
    )
    forecasts = materialize(
        levels.withColumn("date", F.explode(dates))
        .join(counts, ["neighborhood", "date"], "left")
        .withColumns(
            {
                "actual_count": F.zeroifnull("incident_count"),
                "forecast_count": F.col("level") * factor,
            }
        )
    )
    errors = (
        F.avg(F.abs(F.col("actual_count") - F.col(name)))
        for name in ("forecast_count", "baseline")
    )
    logger.info(
        "Held-out mean absolute error: %s, against %s for the four-week mean",
        *forecasts.agg(*errors).first()
    )
    return forecasts.select("neighborhood", "date", "actual_count", "forecast_count")
