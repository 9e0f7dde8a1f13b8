"""Bounded-size sketches for non-additive metrics: distinct counts, quantiles and frequent items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.times import truncate_to_week
from civicmart.session import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
HLL_PRECISION = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 500


def daily_route_sketches(transit: DataFrame) -> DataFrame:
    """Count stop updates and build HyperLogLog sketches of distinct trips and stops per route and date."""

    def build_sketch(column: str) -> Column:
        # Hash the values first: hll_sketch_agg ignores empty strings, which are valid IDs.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
        )

    return (
        transit.filter("route_id IS NOT NULL AND recorded_at IS NOT NULL")
        .groupBy("route_id", F.to_date("recorded_at").alias("date"))
        .agg(
            F.count("*").alias("stop_update_count"),
            build_sketch("trip_id").alias("trips"),
            build_sketch("stop_id").alias("stops"),
        )
    )


def estimate_distinct_trips_and_stops(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct trips and stops per route and week, per week and overall."""
    # grouping_id has one bit set for each rolled-up column.
    grain = F.lit(["route_week", "week", "total"])[F.bit_count(F.grouping_id())]
    return (
        daily_sketches.withColumn("week_start", truncate_to_week("date"))
        .rollup("week_start", "route_id")
        .agg(
            grain.alias("grain"),
            F.sum("stop_update_count").alias("stop_update_count"),
            F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("approx_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("stops")).alias("approx_stops"),
        )
        .select(
            "grain",
            "route_id",
            "week_start",
            "stop_update_count",
            "approx_trips",
            "approx_stops",
        )
    )


def estimate_stop_delay_quantiles(
    transit: DataFrame, percentiles: tuple[int, ...] = (50, 90, 95)
) -> DataFrame:
    """Estimate arrival delay quantiles per stop. Each estimate is a delay observed at that stop."""
    quantiles = F.percentile_approx(
        "arrival_delay_seconds",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        transit.filter("stop_id IS NOT NULL AND arrival_delay_seconds IS NOT NULL")
        .groupBy("stop_id")
        .agg(
            F.count("*").alias("stop_update_count"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_addresses(
    requests: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find addresses that account for at least ``1 / inverse_support`` of requests with a non-null address.

    A Misra-Gries summary yields at most ``2 * inverse_support`` candidates with no false negatives. A second
    pass counts only those candidates, which avoids shuffling the long tail of addresses.
    """
    addresses = requests.select("address").filter("address IS NOT NULL")
    summary = addresses.freqItems(["address"], support=1 / (2 * inverse_support))
    candidates = summary.select(F.explode(summary.columns[0]).alias("candidate"))
    counts = materialize(
        addresses.join(
            F.broadcast(candidates), F.col("address") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("address"))
        .agg(F.count("*").alias("approx_requests"))
    )
    total_requests = counts.agg(F.zeroifnull(F.sum("approx_requests"))).first()[0]
    frequent_addresses = counts.filter(
        F.isnotnull("address")
        & (F.col("approx_requests") * inverse_support >= total_requests)
    )
    return frequent_addresses.withColumn(
        "total_requests", F.lit(total_requests).cast("long")
    )
