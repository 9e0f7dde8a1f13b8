"""Predict a route's hourly mean delay from calendar, weather and recent delay features."""

import logging
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.times import slot_number
from civicmart.models.warehouse import calendar_attributes
from civicmart.session import materialize

logger = logging.getLogger(__name__)

# Delays beyond an hour in either direction are feed errors, so training labels are clipped to this limit.
MAX_TRAINING_DELAY = 3600.0
# Rainfall above this many millimetres per hour has no additional effect on traffic.
SATURATING_RAIN_MM = 6.0
# Prior weight, in hourly observations, for smoothing each route's mean delay towards the global mean.
PRIOR_HOURS = 3
RECENT_HOURS = (1, 3, 24)


def predict_delays(fact: DataFrame, weather: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the predicted and actual mean delay for each route and hour in the fact table from ``cutoff`` on.

    The model is a ridge regression, fitted in a single pass using the normal equations. Each prediction
    uses only delays from strictly earlier hours.
    """
    examples = materialize(
        fact.filter("route_id IS NOT NULL AND date_hour IS NOT NULL")
        .select(
            "date_hour",
            "route_id",
            F.col("avg_delay_seconds").alias("actual_delay_seconds"),
            _clamp(
                F.col("avg_delay_seconds"), -MAX_TRAINING_DELAY, MAX_TRAINING_DELAY
            ).alias("label"),
            (F.col("date_hour") < F.lit(cutoff)).alias("is_training"),
        )
        .join(
            weather.selectExpr("recorded_at AS date_hour", "precipitation_mm"),
            "date_hour",
            "left",
        )
    )
    global_mean, has_variance = (
        examples.filter("is_training")
        .agg(F.avg("label"), F.min("label") < F.max("label"))
        .first()
    )
    predictions = (
        _fit_and_predict(examples, global_mean)
        if has_variance
        else examples.withColumn("prediction", F.lit(global_mean or 0.0))
    )
    holdout = predictions.filter("NOT is_training")

    mae_exprs = (
        F.avg(F.abs(F.col("actual_delay_seconds") - prediction))
        for prediction in (F.col("prediction"), F.lit(global_mean))
    )
    logger.info(
        "Held-out mean absolute error: %s s, against %s s for the mean",
        *holdout.agg(*mae_exprs).first(),
    )
    return holdout.selectExpr(
        "date_hour",
        "route_id",
        "actual_delay_seconds",
        "prediction AS predicted_delay_seconds",
    )


def _fit_and_predict(examples: DataFrame, global_mean: float) -> DataFrame:
    """Fit the model on the training examples and add a ``prediction`` to every row."""
    smoothed_mean = (F.sum("label") + PRIOR_HOURS * global_mean) / (
        F.count("*") + PRIOR_HOURS
    )
    route_means = (
        examples.filter("is_training")
        .groupBy("route_id")
        .agg(smoothed_mean.alias("usual_delay"))
    )
    features = _build_features()
    with_features = (
        examples.join(route_means, "route_id", "left")
        .fillna({"usual_delay": global_mean})
        .withColumn("hour_number", slot_number("date_hour", timedelta(hours=1)))
        .withColumns(features)
    )
    assembler = VectorAssembler(
        inputCols=["usual_delay", *features], outputCol="features"
    )
    vectors = assembler.transform(materialize(with_features))
    return (
        LinearRegression(solver="normal", regParam=1.0)
        .fit(vectors.filter("is_training"))
        .transform(vectors)
    )


def _build_features() -> dict[str, Column]:
    calendar = calendar_attributes(F.col("date_hour"))
    is_rush_hour = calendar["is_rush_hour"]
    is_weekend = calendar["is_weekend"]
    rain = _clamp(F.zeroifnull("precipitation_mm"), 0.0, SATURATING_RAIN_MM)

    def smoothed_rolling_mean(value: Column, hours: int) -> Column:
        """Return the route's mean over the preceding hours, shrunk towards zero when observations are sparse."""
        window = (
            Window.partitionBy("route_id")
            .orderBy("hour_number")
            .rangeBetween(-hours, -1)
        )
        return F.zeroifnull(F.sum(value).over(window)) / (F.count("*").over(window) + 1)

    weekday_rush = (is_rush_hour & ~is_weekend).cast("double")
    excess_delay = F.col("label") - F.col("usual_delay")
    return {
        "weekend": is_weekend.cast("double"),
        "rush": is_rush_hour.cast("double"),
        "weekday_rush": weekday_rush,
        "rain": rain,
        "wetness": F.sqrt(rain),
        # These two features let the model control for the effect of rush hour and rain on recent delays.
        "recent_rush": smoothed_rolling_mean(weekday_rush, 3),
        "recent_wetness": smoothed_rolling_mean(F.sqrt(rain), 3),
        **{
            f"excess_{hours}h": smoothed_rolling_mean(excess_delay, hours)
            for hours in RECENT_HOURS
        },
    }


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
