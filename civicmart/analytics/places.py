"""Geospatial analysis of service requests: nearest neighborhoods, duplicate reports and hotspots."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.geo import is_valid_point
from civicmart.functions.typed_sql import number
from civicmart.operators.combine import join_summary
from civicmart.operators.graph import connected_components
from civicmart.operators.proximity import nearest_within, with_proximity_group
from civicmart.session import materialize

CELLS_PER_DEGREE = 1000

# Cell IDs are in row-major order. Rows span more than 360 degrees, so neighbor offsets never wrap to another row.
_ROW_WIDTH = 400 * CELLS_PER_DEGREE
_FORWARD_CELL_OFFSETS = (0, 1, _ROW_WIDTH - 1, _ROW_WIDTH, _ROW_WIDTH + 1)


def extract_request_locations(requests: DataFrame) -> DataFrame:
    """Return ``row_id``, ``latitude`` and ``longitude`` for provider rows with valid coordinates."""
    points = requests.selectExpr(
        "row_id", f"{number('lat')} AS latitude", f"{number('long')} AS longitude"
    )
    return points.filter(is_valid_point())


def find_nearest_neighborhoods(
    incidents: DataFrame, neighborhoods: DataFrame, max_distance_m: float = 2000
) -> DataFrame:
    """Match each request without a neighborhood to the nearest centroid within ``max_distance_m``, if any."""
    unassigned = incidents.filter("neighborhood IS NULL").selectExpr(
        "service_request_id AS id", "latitude", "longitude"
    )
    centroids = neighborhoods.selectExpr(
        "neighborhood AS name", "avg_latitude AS latitude", "avg_longitude AS longitude"
    )
    nearest = nearest_within(
        unassigned.filter(is_valid_point()),
        centroids.filter(is_valid_point()),
        max_distance_m,
    )
    return unassigned.join(nearest, "id", "left").selectExpr(
        "id AS service_request_id", "nearest", "distance_m"
    )


def group_duplicate_requests(
    incidents: DataFrame,
    max_distance_m: float = 50,
    max_time_gap: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Group requests for the same service that are close in location and time, directly or transitively.

    ``group_id`` is the ID of the earliest request in the group.
    """
    reports = incidents.filter(is_valid_point()).selectExpr(
        "service_request_id",
        "service_name AS kind",
        "requested_datetime AS time",
        "latitude",
        "longitude",
    )
    members = with_proximity_group(reports.dropna(), max_distance_m, max_time_gap)
    groups = members.groupBy("group").agg(
        F.min(F.struct("time", "service_request_id"))["service_request_id"].alias(
            "group_id"
        ),
        F.count("*").alias("group_size"),
    )
    return join_summary(members, groups, ["group"]).select(
        "service_request_id", "group_id", "group_size"
    )


def detect_hotspots(points: DataFrame, density_factor: int = 2) -> DataFrame:
    """Find dense grid cells and label each with the contiguous hotspot it belongs to.

    A cell is dense if its count is at least ``density_factor`` times the mean count of non-empty cells.
    Each hotspot is identified by its southernmost cell, with ties going to the westernmost.
    """
    cell_y = F.floor(F.col("latitude") * CELLS_PER_DEGREE).alias("cell_y")
    cell_x = F.floor(F.col("longitude") * CELLS_PER_DEGREE).alias("cell_x")
    cells = materialize(
        points.groupBy(cell_y, cell_x).agg(F.count("*").alias("requests"))
    )
    total_requests, cell_count = cells.agg(
        F.zeroifnull(F.sum("requests")), F.count("*")
    ).first()
    dense_cells = cells.filter(
        F.col("requests")
        >= math.ceil(Fraction(density_factor * total_requests, cell_count or 1))
    )
    dense_cells = dense_cells.withColumn(
        "node", F.col("cell_y") * _ROW_WIDTH + F.col("cell_x")
    )

    neighbor_ids = F.array(
        *(F.col("node") + offset for offset in _FORWARD_CELL_OFFSETS)
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("src"), F.explode(neighbor_ids).alias("dst")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("dst")), "dst", "left_semi"
    )
    members = dense_cells.join(connected_components(edges), "node")
    first_cell = F.min(F.struct("cell_y", "cell_x"))
    hotspots = members.groupBy("component").agg(
        first_cell["cell_y"].alias("hotspot_y"),
        first_cell["cell_x"].alias("hotspot_x"),
        F.count("*").alias("hotspot_cells"),
        F.sum("requests").alias("hotspot_requests"),
    )
    return join_summary(members, hotspots, ["component"]).drop("node", "component")
