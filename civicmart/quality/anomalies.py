"""Detect snapshots that are valid JSON but statistical outliers within their feed.

Each snapshot is summarized by its volume, the null rate of each staged column, and the means of
selected values. Baselines are computed per feed and metric from the quartiles over all snapshots,
which are more robust to outliers than the mean and standard deviation.
Volume varies by time of day, so each hour with enough snapshots gets its own baseline.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.feeds import INCIDENTS, TRANSIT, WEATHER, Feed
from civicmart.models.staging import STAGING_MODELS
from civicmart.models.versions import WEATHER_MEASURES
from civicmart.operators.combine import union_labelled
from civicmart.session import materialize

VOLUME = "volume"
NULL_RATE = "null_rate"
LEVEL = "level"

# SQL expressions over staged columns whose per-snapshot means are monitored. The log scale and zero
# exclusion prevent a single very late report or a point at (0, 0) from flagging the whole snapshot.
LEVEL_FIELDS = {
    WEATHER: {measure: measure for measure in WEATHER_MEASURES},
    TRANSIT: {
        "arrival_delay_seconds": "arrival_delay_seconds",
        "log10_report_age_seconds": "log10(1 + abs(unix_seconds(ingested_at) - unix_seconds(recorded_at)))",
    },
    INCIDENTS: {"latitude": "nullif(latitude, 0)", "longitude": "nullif(longitude, 0)"},
}

# Outlier bounds lie this many interquartile ranges (IQRs) beyond the quartiles: Tukey's "far out" fences.
IQR_MULTIPLIER = 3.0
# A minimum spread avoids false positives when the IQR is near zero. It tolerates a volume within
# a factor of about 1.35, a null rate within 15 percentage points, and a level within 0.3%.
_MIN_SPREAD = {
    VOLUME: "0.1D",
    NULL_RATE: "0.05D",
    LEVEL: "greatest(0.001D * abs(median), 1e-6)",
}
# Hours with fewer snapshots than this fall back to the all-day baseline.
MIN_SNAPSHOTS_PER_HOUR = 12
_ALL_HOURS = -1
_QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}


def snapshot_metrics(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``observed`` value and record count for each distinct snapshot and metric."""
    model = STAGING_MODELS[feed]
    nullable_columns = [column for column in model.columns if column != "ingested_at"]
    null_rates = [
        _metric(NULL_RATE, column, F.avg(F.isnull(column).cast("int")))
        for column in nullable_columns
    ]
    means = [
        _metric(LEVEL, name, F.avg(F.expr(sql)))
        for name, sql in LEVEL_FIELDS[feed].items()
    ]

    snapshot_keys = ["ingested_at", "payload_hash"]
    hashed = raw.withColumn("payload_hash", F.xxhash64("raw_data"))
    payload_stats = (
        model.all_versions(hashed, strict=False)
        .groupBy(*snapshot_keys)
        .agg(
            F.count("*").alias("versions"),
            F.array(*null_rates, *means).alias("metrics"),
        )
    )
    # Counting raw rows distinguishes duplicate rows from a larger payload and preserves empty payloads.
    snapshots = (
        hashed.groupBy(*snapshot_keys)
        .count()
        .join(payload_stats, snapshot_keys, "left")
    )
    metrics = F.concat(
        F.coalesce("metrics", F.array()),
        F.array(_metric(VOLUME, "records", F.col("records"))),
    )
    return (
        snapshots.withColumn("records", F.expr("zeroifnull(versions) div count"))
        .select(*snapshot_keys, "records", F.inline(metrics))
        .filter("observed IS NOT NULL")
    )


def find_anomalous_snapshots(
    raw: Mapping[Feed, DataFrame], iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row per snapshot and metric that falls outside its feed's normal range.

    ``severity`` is the distance from that range in IQRs. ``payload_hash`` is the ``xxhash64`` of
    the payload and distinguishes snapshots with the same ``ingested_at``.
    """
    is_volume = F.col("metric") == VOLUME
    is_rate = F.col("metric") == NULL_RATE
    metrics = union_labelled(
        "feed", {feed.name: snapshot_metrics(df, feed) for feed, df in raw.items()}
    )
    # Volumes vary multiplicatively, so score them on a log scale.
    score = F.when(is_volume, F.log1p("observed")).otherwise(F.col("observed"))
    hour = F.when(is_volume, F.hour("ingested_at")).otherwise(_ALL_HOURS)
    metrics = materialize(metrics.withColumns({"score": score, "hour": hour}))

    # Widen the bounds for small samples, where rates are noisy: one null in two records is 50%.
    margin = iqr_multiplier * F.col("spread") + F.when(
        is_rate, 1 / F.sqrt("records")
    ).otherwise(0.0)
    low = F.col("lower_quartile") - margin
    high = F.col("upper_quartile") + margin

    def to_original_scale(bound: Column) -> Column:
        rate = F.least(F.greatest(bound, F.lit(0.0)), F.lit(1.0))
        return (
            F.when(is_volume, F.greatest(F.expm1(bound), F.lit(0.0)))
            .when(is_rate, rate)
            .otherwise(bound)
        )

    # Safe to broadcast: one baseline per declared metric and hour, about 100 rows regardless of data size.
    return (
        metrics.join(
            F.broadcast(_compute_baselines(metrics)),
            ["feed", "metric", "field", "hour"],
        )
        .withColumn(
            "severity",
            F.greatest(low - F.col("score"), F.col("score") - high) / F.col("spread"),
        )
        .filter("severity > 0")
        .select(
            "feed",
            "ingested_at",
            "payload_hash",
            "records",
            "metric",
            "field",
            "observed",
            to_original_scale(low).alias("normal_low"),
            to_original_scale(high).alias("normal_high"),
            "severity",
        )
    )


def _metric(metric: str, field: str, observed: Column) -> Column:
    value = observed.cast("double").alias("observed")
    return F.struct(F.lit(metric).alias("metric"), F.lit(field).alias("field"), value)


def _compute_baselines(metrics: DataFrame) -> DataFrame:
    quartiles = F.percentile_approx("score", list(_QUARTILES.values()), accuracy=1000)
    min_spread = F.coalesce(
        *(
            F.when(F.col("metric") == metric, F.expr(sql))
            for metric, sql in _MIN_SPREAD.items()
        )
    )
    keys = ["feed", "metric", "field"]
    overall = metrics.groupBy(*keys).agg(quartiles.alias("overall"))
    hourly_quartiles = F.when(F.count("*") >= MIN_SNAPSHOTS_PER_HOUR, quartiles).alias(
        "own"
    )
    hourly = metrics.groupBy(*keys, "hour").agg(hourly_quartiles)
    return (
        hourly.join(overall, keys)
        .select(
            *keys,
            "hour",
            *(
                F.coalesce("own", "overall")[i].alias(name)
                for i, name in enumerate(_QUARTILES)
            )
        )
        .withColumn(
            "spread",
            F.greatest(F.col("upper_quartile") - F.col("lower_quartile"), min_spread),
        )
    )
