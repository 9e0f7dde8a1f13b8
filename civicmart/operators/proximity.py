"""Spatial operators that use a grid index to avoid all-pairs comparisons."""

import itertools
import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.geo import to_cartesian, chord_m, great_circle_m
from civicmart.functions.times import floor_div, to_micros
from civicmart.operators.combine import union_all
from civicmart.operators.graph import connected_components
from civicmart.session import materialize

# Maximum number of point pairs for which two boxes are compared directly instead of being split.
DIRECT_COMPARISONS = 1024

_AXES = ("x", "y", "z")
_EDGE_COLUMNS = ["src", "dst"]

# Link distance in cell widths. Cells are cubes whose diagonal is just under this distance.
_LINK_RADIUS = math.sqrt(3) * 1.0001
# Bucket size for the neighbor search, in cells per side and in time windows.
_BUCKET_CELLS, _BUCKET_WINDOWS = 8, 4


def nearest_within(points: DataFrame, places: DataFrame, max_m: float) -> DataFrame:
    """For each point ``id``, return the ``name`` of the ``nearest`` place within ``max_m`` and its ``distance_m``.

    Both inputs need ``latitude`` and ``longitude``. Each place is replicated to the eight grid cells
    that its search radius overlaps, so a point is joined only to nearby places. Ties are broken by the
    smallest name, and points with no place in range are dropped.
    """
    cell_m = 2 * max_m
    join_keys = [f"cell_{axis}" for axis in _AXES]
    gridded = points.withColumns(
        {
            f"cell_{axis}": F.floor(coord / cell_m)
            for axis, coord in to_cartesian().items()
        }
    )
    candidates = places
    for axis, coord in to_cartesian().items():
        cell_range = F.sequence(
            F.floor((coord - max_m) / cell_m), F.floor((coord + max_m) / cell_m)
        )
        candidates = candidates.withColumn(f"cell_{axis}", F.explode(cell_range))
    candidates = candidates.selectExpr(
        *join_keys, "name", "latitude AS place_latitude", "longitude AS place_longitude"
    )
    return (
        gridded.join(candidates, join_keys)
        .withColumn(
            "distance_m",
            great_circle_m(
                "latitude", "longitude", "place_latitude", "place_longitude"
            ),
        )
        .filter(F.col("distance_m") <= max_m)
        .groupBy("id")
        .agg(F.min(F.struct("distance_m", "name")).alias("best"))
        .select("id", F.col("best.name").alias("nearest"), "best.distance_m")
    )


def with_proximity_group(
    events: DataFrame,
    max_m: float,
    max_gap: timedelta,
    direct_comparisons: int = DIRECT_COMPARISONS,
) -> DataFrame:
    """Add a ``group`` label shared by all events that are transitively linked in space and time.

    Two events are linked if their ``kind`` is equal, their ``time`` differs by at most ``max_gap``,
    and their ``latitude`` and ``longitude`` are within ``max_m``. The result is exact, but the links
    are never enumerated, because n events at one location have O(n^2) of them.

    Events are assigned to grid cells small enough that all events in a cell are linked, so it only
    remains to find which neighboring cells have *any* link. Bounding boxes decide most pairs, small
    pairs are compared directly, and dense ones are bisected on every axis until either check applies.
    """
    window = to_micros(max_gap)
    cell_m = chord_m(max_m) / _LINK_RADIUS
    position = {axis: coord / cell_m for axis, coord in to_cartesian().items()} | {
        "t": F.unix_micros("time")
    }
    cell = F.concat_ws(
        ":", *(F.floor(axis) for axis in _AXES), floor_div(F.col("t"), window), "kind"
    )
    gridded = materialize(events.withColumns(position).withColumn("cell", cell))

    points = gridded.select(
        "kind", "cell", F.struct(*position).alias("point")
    ).distinct()
    labels = connected_components(_linked_cells(points, window, direct_comparisons))
    labelled = gridded.join(labels.withColumnRenamed("node", "cell"), "cell", "left")
    return labelled.select(
        *events.columns, F.coalesce("component", "cell").alias("group")
    )


def _linked_cells(points: DataFrame, window: int, direct_comparisons: int) -> DataFrame:
    """Return enough ``src``, ``dst`` edges between cells to preserve their connected components."""
    points = points.withColumns({"box": F.col("cell"), "parent": F.col("cell")})
    pairs = _neighboring_boxes(_bounding_boxes(points), window)
    edges = []
    for depth in itertools.count(1):
        pairs = materialize(
            _prune_and_classify_pairs(pairs, window, direct_comparisons)
        )
        edges.append(pairs.filter("next_step = 'link'").select(*_EDGE_COLUMNS))
        has_dense_pairs = not pairs.filter("next_step = 'split'").isEmpty()
        if has_dense_pairs:
            # In dense areas, most cells are already connected transitively and need no direct edge.
            edges = [connected_components(union_all(edges)).toDF(*_EDGE_COLUMNS)]
            pairs = materialize(_filter_unconnected_pairs(pairs, edges[0]))

        expanded = _expand_box_pairs(
            pairs.filter("next_step = 'compare'"),
            points.selectExpr("box", "point AS item"),
        )
        edges.append(
            expanded.filter(_within_link_range("a", "a", "b", "b", window))
            .select(*_EDGE_COLUMNS)
            .distinct()
        )
        dense_pairs = pairs.filter("next_step = 'split'")
        if not has_dense_pairs or dense_pairs.isEmpty():
            return union_all(edges)

        boxes_to_split = dense_pairs.select(
            F.explode(F.array("box_a", "box_b")).alias("box")
        ).distinct()
        child_box_columns = {"parent": F.col("box"), "box": _box_key(depth, window)}
        points = materialize(
            points.join(boxes_to_split, "box", "left_semi").withColumns(
                child_box_columns
            )
        )
        pairs = _expand_box_pairs(
            dense_pairs, _bounding_boxes(points).selectExpr("parent AS box", "item")
        )


def _filter_unconnected_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the pairs whose cells do not already share a component label."""
    for endpoint in _EDGE_COLUMNS:
        pairs = pairs.join(labels.toDF(endpoint, f"{endpoint}_label"), endpoint, "left")
    return pairs.filter("(src_label = dst_label) IS NOT TRUE").drop(
        "src_label", "dst_label"
    )


def _prune_and_classify_pairs(
    pairs: DataFrame, window: int, direct_comparisons: int
) -> DataFrame:
    """Drop box pairs that are out of range and assign a ``next_step`` to the rest."""
    next_step = (
        F.when(
            _within_link_range("a.sample", "a.sample", "b.sample", "b.sample", window),
            "link",
        )
        .when(F.col("a.size") <= direct_comparisons / F.col("b.size"), "compare")
        .otherwise("split")
    )
    return (
        pairs.filter(_within_link_range("a.low", "a.high", "b.low", "b.high", window))
        .withColumn("next_step", next_step)
        .selectExpr(
            "a.cell AS src",
            "b.cell AS dst",
            "a.box AS box_a",
            "b.box AS box_b",
            "next_step",
        )
    )


def _box_key(depth: int, window: int) -> Column:
    """Return the key of a point's box after its cell is bisected ``depth`` times on every axis."""
    scaled = [F.col(f"point.{axis}") for axis in _AXES] + [
        F.pmod("point.t", F.lit(window)) / window
    ]
    return F.concat_ws(":", *(F.floor(coord * 2.0**depth) for coord in scaled), "cell")


def _bounding_boxes(points: DataFrame) -> DataFrame:
    """Return one row per box, with an ``item`` struct of its corners, ``size`` and one ``sample`` point."""
    dimensions = (*_AXES, "t")
    item = F.struct(
        "cell",
        "box",
        F.count("*").alias("size"),
        F.min("point").alias("sample"),
        F.struct(*(F.min(f"point.{dim}").alias(dim) for dim in dimensions)).alias(
            "low"
        ),
        F.struct(*(F.max(f"point.{dim}").alias(dim) for dim in dimensions)).alias(
            "high"
        ),
    )
    return points.groupBy("cell", "box", "parent", "kind").agg(item.alias("item"))


def _neighboring_boxes(boxes: DataFrame, window: int) -> DataFrame:
    """Return pairs ``a``, ``b`` of unsplit cells that may be in range. Geometry bounds the pairs per cell.

    One side of the join is keyed by its low corner's bucket; the other is replicated to every bucket in range.
    """
    spans = {axis: (math.ceil(_LINK_RADIUS), _BUCKET_CELLS) for axis in _AXES} | {
        "t": (window, _BUCKET_WINDOWS * window)
    }
    left = right = boxes.select("kind", "item")
    for dim, (radius, bucket_size) in spans.items():
        corner = F.floor(f"item.low.{dim}")
        left = left.withColumn(dim, floor_div(corner, bucket_size))
        bucket_range = F.sequence(
            floor_div(corner - radius, bucket_size),
            floor_div(corner + radius, bucket_size),
        )
        right = right.withColumn(dim, F.explode(bucket_range))
    candidates = left.withColumnRenamed("item", "a").join(
        right.withColumnRenamed("item", "b"), [*spans, "kind"]
    )
    return candidates.filter("a.cell < b.cell")


def _expand_box_pairs(pairs: DataFrame, box_items: DataFrame) -> DataFrame:
    """Expand each box pair into the cross product of its boxes' ``item`` values, as ``a`` and ``b``."""
    left, right = (
        box_items.selectExpr(f"box AS box_{side}", f"item AS {side}") for side in "ab"
    )
    # Pairs are small in bytes but expensive to expand, so repartition explicitly rather than by data size.
    repartitioned = pairs.repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, "box_a"
    )
    return repartitioned.join(left, "box_a").join(right, "box_b")


def _within_link_range(
    low_a: str, high_a: str, low_b: str, high_b: str, window: int
) -> Column:
    """Check whether two boxes, given by their corners, are within link range. Pass a point as both corners."""

    def gap_sql(dim: str) -> str:
        return f"greatest({low_a}.{dim} - {high_b}.{dim}, {low_b}.{dim} - {high_a}.{dim}, 0)"

    squared_distance = " + ".join(f"pow({gap_sql(axis)}, 2)" for axis in _AXES)
    return (F.expr(squared_distance) <= _LINK_RADIUS**2) & (
        F.expr(gap_sql("t")) <= window
    )
