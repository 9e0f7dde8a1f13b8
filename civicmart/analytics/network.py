"""Graph analysis of the stop network derived from observed trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.analytics.arrivals import passages
from civicmart.operators.combine import join_summary
from civicmart.operators.graph import connected_components, shortest_paths
from civicmart.operators.ranking import most_frequent
from civicmart.session import materialize


def find_stop_components(transit: DataFrame) -> DataFrame:
    """Assign each stop to a connected component, where stops are linked by shared trip IDs.

    A bipartite graph of trips and stops needs one edge per (trip, stop) rather than one per pair of
    stops. Node IDs are prefixed to avoid collisions between trip and stop IDs.
    """
    trip_stops = (
        transit.filter("stop_id IS NOT NULL").select("trip_id", "stop_id").distinct()
    )
    nodes = connected_components(
        trip_stops.selectExpr(
            "concat('t', trip_id) AS src", "concat('s', stop_id) AS dst"
        )
    )
    stops = nodes.filter(F.col("node").startswith("s")).selectExpr(
        "substring(node, 2) AS stop_id", "component"
    )
    networks = stops.groupBy("component").agg(
        F.min("stop_id").alias("network_id"), F.count("*").alias("network_stops")
    )
    return join_summary(stops, networks, ["component"]).drop("component")


def build_travel_time_edges(arrivals: DataFrame) -> DataFrame:
    """Build directed edges between consecutive stops. ``cost`` is the lower median of the positive travel times."""
    edge_keys = ["from_stop_id", "to_stop_id"]
    histogram = (
        passages(arrivals)
        .filter("run_seconds > 0")
        .groupBy(*edge_keys, "run_seconds")
        .agg(F.count("*").alias("count"), F.min("route_id").alias("route_id"))
    )
    edge_window = Window.partitionBy(*edge_keys)
    reaches_median = 2 * F.sum("count").over(
        edge_window.orderBy("run_seconds")
    ) >= F.sum("count").over(edge_window)
    return (
        histogram.withColumn("past_middle", reaches_median)
        .filter("past_middle")
        .groupBy(*edge_keys)
        .agg(F.min("run_seconds").alias("cost"), F.min("route_id").alias("route_id"))
        .withColumnsRenamed({"from_stop_id": "src", "to_stop_id": "dst"})
    )


def compute_travel_times_from_busiest_stop(arrivals: DataFrame) -> DataFrame:
    """Compute shortest travel times from the stop with the most arrivals, excluding wait and transfer times."""
    arrivals = materialize(arrivals)
    origin = materialize(
        arrivals.groupBy("stop_id")
        .count()
        .agg(most_frequent("stop_id", "count").alias("node"))
    )
    reachable_stops = shortest_paths(
        build_travel_time_edges(arrivals), origin.dropna(), keep_together=["route_id"]
    )
    return reachable_stops.select(
        F.col("node").alias("stop_id"),
        F.lit(origin.first().node).cast("string").alias("origin_stop_id"),
        F.col("cost").alias("travel_seconds"),
    )
