"""Stop arrivals and derived metrics: segment delays, headways and prediction error.

Each poll updates the predictions for a trip's remaining stops, so the latest prediction is the best
estimate of the actual arrival. A *stop visit* is identified by trip, service day and stop sequence number.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.json_sql import scalar
from civicmart.functions.times import whole_intervals_between
from civicmart.functions.typed_sql import epoch_time, integer
from civicmart.models.staging import STG_TRANSIT
from civicmart.operators.combine import join_summary
from civicmart.operators.ranking import latest_per_key
from civicmart.session import materialize

STOP_VISIT_KEYS = ["trip_id", "start_date", "stop_sequence"]
_DETAIL_COLUMNS = [
    "route_id",
    "direction_id",
    "stop_id",
    "arrival_at",
    "arrival_delay_seconds",
]

# Headways below this threshold count as bunching.
BUNCHING_THRESHOLD_SECONDS = 120
LEAD_TIME_BUCKET_MINUTES = 5

# Consecutive stop visits are paired within buckets of 2**10 sequence numbers.
_STRETCH_BITS = 10


def extract_arrival_predictions(raw_transit: DataFrame) -> DataFrame:
    """Return all stop update versions with non-null visit keys, arrival details and timestamps."""
    versions = STG_TRANSIT.versions(
        raw_transit,
        extra_trip_fields={
            "start_date": ("Trip.StartDate", scalar),
            "direction_id": ("Trip.DirectionId", integer),
        },
        extra_stop_fields={
            "stop_sequence": ("StopSequence", integer),
            "arrival_at": ("Arrival.Time", epoch_time),
        },
    )
    return versions.select(
        *STOP_VISIT_KEYS, *_DETAIL_COLUMNS, "recorded_at", "ingested_at"
    ).dropna()


def get_latest_arrivals(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per stop visit. Repeat visits to a stop on a loop route are kept separate."""
    return latest_per_key(
        predictions, STOP_VISIT_KEYS, ["recorded_at", "ingested_at", *_DETAIL_COLUMNS]
    ).drop("ingested_at")


def passages(arrivals: DataFrame) -> DataFrame:
    """Return the travel time (``run_seconds``) and added delay (``gain_seconds``) between consecutive stop visits.

    The window is partitioned by sequence bucket as well as trip, to bound the partition size if one trip ID
    has very many visits. A visit on a bucket boundary is also copied to the previous bucket so no segment is lost.
    """
    bucket = F.shiftright("stop_sequence", _STRETCH_BITS)
    is_bucket_start = F.shiftleft(bucket, _STRETCH_BITS) == F.col("stop_sequence")
    buckets = F.when(is_bucket_start, F.array(bucket, bucket - 1)).otherwise(
        F.array(bucket)
    )
    trip_window = Window.partitionBy("trip_id", "start_date", "stretch").orderBy(
        "stop_sequence"
    )
    next_visit = F.lead(
        F.struct("stop_sequence", "stop_id", "arrival_at", "arrival_delay_seconds")
    )
    return (
        arrivals.withColumn("stretch", F.explode(buckets))
        .withColumn("next", next_visit.over(trip_window))
        .filter("next.stop_sequence - 1 = stop_sequence")
        .selectExpr(
            "route_id",
            "stop_id AS from_stop_id",
            "next.stop_id AS to_stop_id",
            "unix_seconds(next.arrival_at) - unix_seconds(arrival_at) AS run_seconds",
            "try_subtract(next.arrival_delay_seconds, arrival_delay_seconds) AS gain_seconds",
        )
    )


def compute_segment_delay_gain(arrivals: DataFrame) -> DataFrame:
    """Aggregate travel time and added delay per route and pair of consecutive stops."""
    return (
        passages(arrivals)
        .groupBy("route_id", "from_stop_id", "to_stop_id")
        .agg(
            F.count("*").alias("passages"),
            F.avg("run_seconds").alias("avg_run_seconds"),
            F.avg("gain_seconds").alias("avg_gain_seconds"),
            F.max("gain_seconds").alias("max_gain_seconds"),
        )
    )


def headways(arrivals: DataFrame) -> DataFrame:
    """Compute headways (time between consecutive vehicles) and bunching counts per route, direction and stop.

    Arrivals in the same second are pre-aggregated and treated as zero headways, which limits each
    window partition to one row per second of the service day.
    """
    group_keys = ["route_id", "direction_id", "stop_id"]
    arrivals_per_second = arrivals.groupBy(
        *group_keys, "start_date", F.unix_seconds("arrival_at").alias("second")
    ).count()
    previous_arrival = F.lag("second").over(
        Window.partitionBy(*group_keys, "start_date").orderBy("second")
    )
    zero_headway_count = F.sum(F.col("count") - 1)
    headway_count = F.count("gap") + zero_headway_count
    return (
        arrivals_per_second.withColumn("gap", F.col("second") - previous_arrival)
        .groupBy(*group_keys)
        .agg(
            headway_count.alias("headways"),
            F.try_divide(F.sum(F.zeroifnull("gap")), headway_count).alias(
                "avg_headway_seconds"
            ),
            F.max(F.zeroifnull("gap")).alias("max_headway_seconds"),
            (
                F.count_if(F.col("gap") < BUNCHING_THRESHOLD_SECONDS)
                + zero_headway_count
            ).alias("bunched"),
        )
        .filter("headways > 0")
    )


def compute_prediction_error(predictions: DataFrame) -> DataFrame:
    """Compute the error of earlier predictions against each stop visit's final one, by route and lead time."""
    prediction_keys = ["arrival_at", "recorded_at", *STOP_VISIT_KEYS]
    deduplicated = materialize(
        latest_per_key(predictions, prediction_keys, ["ingested_at", *_DETAIL_COLUMNS])
    )
    final_predictions = get_latest_arrivals(deduplicated).selectExpr(
        *STOP_VISIT_KEYS,
        "route_id",
        "arrival_at AS final_at",
        "recorded_at AS final_from"
    )
    lead_time_bucket = whole_intervals_between(
        "recorded_at", "arrival_at", timedelta(minutes=LEAD_TIME_BUCKET_MINUTES)
    )
    error = F.unix_seconds("arrival_at") - F.unix_seconds("final_at")
    return (
        join_summary(
            deduplicated.select(*prediction_keys), final_predictions, STOP_VISIT_KEYS
        )
        .filter("recorded_at < final_from")
        .groupBy(
            "route_id",
            (lead_time_bucket * LEAD_TIME_BUCKET_MINUTES).alias("lead_minutes"),
        )
        .agg(
            F.count("*").alias("predictions"),
            F.avg(error).alias("avg_error_seconds"),
            F.avg(F.abs(error)).alias("avg_abs_error_seconds"),
        )
    )
