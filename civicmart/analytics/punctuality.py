"""Punctuality metrics for routes and stops.

Each report pre-aggregates stop updates before any join or window, so high-volume routes do not
cause data skew. All updates are weighted equally: no metric is an average of hourly or daily
averages.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.measures import is_on_time, rounded_percent
from civicmart.functions.times import truncate_to_hour, slot_number
from civicmart.operators.ranking import most_frequent, top_per_group


def aggregate_delays(transit: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate stop updates with a non-null arrival delay into additive totals for ``build_pooled_measures``."""
    return (
        transit.filter("arrival_delay_seconds IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("updates"),
            F.count_if(is_on_time()).alias("on_time"),
            F.sum(F.col("arrival_delay_seconds").cast("double")).alias("total_delay"),
        )
    )


def aggregate_hourly_delays(transit: DataFrame) -> DataFrame:
    """Aggregate delay totals by ``route_id`` and ``date_hour``."""
    return aggregate_delays(
        transit, "route_id", truncate_to_hour("recorded_at").alias("date_hour")
    )


def build_pooled_measures() -> list[Column]:
    """Build expressions for update count, mean delay and on-time percentage over ``aggregate_delays`` output."""
    update_count = F.sum("updates")
    return [
        update_count.alias("stop_update_count"),
        (F.sum("total_delay") / update_count).alias("avg_delay_seconds"),
        rounded_percent(F.sum("on_time"), update_count).alias("on_time_pct"),
    ]


def aggregate_by_rush_hour(transit: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate route punctuality by weekend and rush-hour flags. Both are null for hours not in ``dim_date``."""
    hourly_delays = aggregate_hourly_delays(transit).join(dim_date, "date_hour", "left")
    return hourly_delays.groupBy("route_id", "is_weekend", "is_rush_hour").agg(
        *build_pooled_measures()
    )


def get_most_delayed_stops(transit: DataFrame, n: int = 5) -> DataFrame:
    """Return each route's top ``n`` stops by mean delay, flagging whether it is the stop's primary route."""
    stop_stats = (
        transit.filter("route_id IS NOT NULL AND stop_id IS NOT NULL")
        .groupBy("route_id", "stop_id")
        .agg(
            F.avg("arrival_delay_seconds").alias("avg_delay_seconds"),
            F.count("arrival_delay_seconds").alias("stop_update_count"),
            F.count("*").alias("sightings"),
        )
    )
    primary_route = most_frequent(
        "route_id", "sightings", Window.partitionBy("stop_id")
    )
    stop_delays = stop_stats.withColumn(
        "is_primary_route", F.col("route_id") == primary_route
    ).filter("stop_update_count > 0")
    sort_order = [F.desc("avg_delay_seconds"), F.desc("stop_update_count"), "stop_id"]
    most_delayed = top_per_group(stop_delays, ["route_id"], sort_order, n)
    return most_delayed.select(
        "route_id",
        "place",
        "stop_id",
        "avg_delay_seconds",
        "stop_update_count",
        "is_primary_route",
    )


def compute_rolling_punctuality(transit: DataFrame) -> DataFrame:
    """Compute each route's punctuality per day and over the seven calendar days ending on that day."""
    valid_updates = transit.filter("route_id IS NOT NULL AND recorded_at IS NOT NULL")
    window_7d = (
        Window.partitionBy("route_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    return aggregate_delays(
        valid_updates, "route_id", F.to_date("recorded_at").alias("date")
    ).select(
        "route_id",
        "date",
        F.col("updates").alias("stop_update_count"),
        rounded_percent(F.col("on_time"), F.col("updates")).alias("on_time_pct"),
        F.sum("updates").over(window_7d).alias("stop_update_count_7d"),
        rounded_percent(
            F.sum("on_time").over(window_7d), F.sum("updates").over(window_7d)
        ).alias("on_time_pct_7d"),
    )


def compute_delay_percentiles(
    transit: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact delay percentiles per route using the nearest-rank method.

    Delays are whole seconds, so each route's updates aggregate to a small histogram whose cumulative
    counts give the percentiles. This avoids collecting or sorting individual updates.
    """
    histogram = (
        transit.filter("arrival_delay_seconds IS NOT NULL")
        .groupBy("route_id", "arrival_delay_seconds")
        .count()
    )
    route_window = Window.partitionBy("route_id")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(
                route_window.orderBy("arrival_delay_seconds")
            ),
            "total": F.sum("count").over(route_window),
        }
    )

    def build_percentile_expr(percentile: int) -> Column:
        reaches_percentile = F.col("so_far") * 100 >= F.col("total") * percentile
        return F.min(F.when(reaches_percentile, F.col("arrival_delay_seconds"))).alias(
            f"p{percentile}_seconds"
        )

    return cumulative_counts.groupBy("route_id").agg(
        F.sum("count").alias("stop_update_count"),
        *map(build_percentile_expr, percentiles),
    )


def find_disruption_periods(fact: DataFrame, threshold_pct: float = 50) -> DataFrame:
    """Find periods of consecutive hours in which a route's on-time percentage was below ``threshold_pct``."""
    disrupted_hours = fact.filter(
        "route_id IS NOT NULL AND date_hour IS NOT NULL"
    ).filter(F.col("on_time_pct") < threshold_pct)
    # Gaps and islands: the hour index minus the row number is constant across consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy("route_id").orderBy("date_hour")
    )
    return (
        disrupted_hours.withColumn(
            "spell", slot_number("date_hour", timedelta(hours=1)) - row_number
        )
        .groupBy("route_id", "spell")
        .agg(
            F.min("date_hour").alias("first_hour"),
            F.max("date_hour").alias("last_hour"),
            F.count("*").alias("hours"),
            F.sum("stop_update_count").alias("stop_update_count"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
        .drop("spell")
    )
