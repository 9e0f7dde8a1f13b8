"""Tests comparing the generic operators with brute-force results, using low thresholds to cover every branch."""

import itertools
import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from civicmart.functions.geo import EARTH_RADIUS_M
from civicmart.operators.combine import broadcast_if_small, null_safe_join
from civicmart.operators.graph import connected_components, shortest_paths
from civicmart.operators.proximity import nearest_within, with_proximity_group
from civicmart.operators.sequences import (
    first_by_id,
    merge_intervals,
    state_periods,
    with_row_index,
)
from tests.samples import at, frame, collect_tuples

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def group_by_label(labelled_items):
    """Group ``(item, label)`` pairs by label and return one frozenset of items per label."""
    groups = defaultdict(set)
    for item, label in labelled_items:
        groups[label].add(item)
    return set(map(frozenset, groups.values()))


def brute_force_components(edges):
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def haversine_metres(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(
            math.sqrt(
                sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
            )
        )
    )


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_task):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += [(1000, leaf) for leaf in range(1001, 1200)] + [(5000, 5000)] * 2
    edges += [(rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(80)]
    labels = collect_tuples(
        connected_components(
            frame(spark, "src bigint, dst bigint", edges), edges_per_task
        )
    )
    assert len(labels) == len(dict(labels))
    assert group_by_label(labels) == brute_force_components(edges)


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_shortest_paths_across_blocks(spark, edges_per_task):
    rng = random.Random(0)
    edges = [(f"n{n:02}", f"n{n + 1:02}", rng.randrange(5)) for n in range(90)]
    edges += [
        (f"n{rng.randrange(90):02}", f"n{rng.randrange(10, 90):02}", rng.randrange(60))
        for _ in range(25)
    ]
    distances = {"n10": 0}
    for _, (src, dst, cost) in itertools.product(range(100), edges):
        if src in distances:
            distances[dst] = min(distances.get(dst, math.inf), distances[src] + cost)
    edges_df = frame(spark, "src string, dst string, cost bigint", edges)
    origin_df = frame(spark, "node string", [("n10",)])
    assert collect_tuples(
        shortest_paths(edges_df, origin_df, edges_per_task=edges_per_task)
    ) == sorted(distances.items())


def test_shortest_paths_returns_only_origin_when_it_has_no_outgoing_edges(spark):
    edges_df = frame(spark, "src string, dst string, cost bigint", [("a", "b", 1)])
    assert collect_tuples(
        shortest_paths(edges_df, frame(spark, "node string", [("b",)]))
    ) == [("b", 0)]


@pytest.mark.parametrize("direct_comparisons", [4, 1024])
def test_proximity_groups_match_brute_force(spark, direct_comparisons):
    rng, events = random.Random(1), []

    def add_random_events(count, latitude, longitude, jitter_m, minute_offsets):
        for _ in range(count):
            lat, lon = (
                centre + rng.uniform(-jitter_m, jitter_m) * DEGREES_PER_METRE
                for centre in (latitude, longitude)
            )
            time = at("1970-01-01") + timedelta(minutes=rng.choice(minute_offsets))
            events.append(
                (len(events), rng.choice("aab"), time, lat, (lon + 180) % 360 - 180)
            )

    add_random_events(150, 35, -128, 200, range(-150, 150))
    add_random_events(60, 0, 180, 120, [0, 60, 121])
    add_random_events(20, 10, 10, 0, [0, 60, 121])
    # Dense clusters separated by gaps just under or just over the distance threshold.
    for offset_m in itertools.accumulate([0, 56, 58, 59, 60, 61, 62, 63]):
        add_random_events(30, 20 + offset_m * DEGREES_PER_METRE, 20, 6, range(70))
    events += [
        (
            len(events) + n,
            "a",
            at("1970-01-01"),
            90 - 20 * DEGREES_PER_METRE,
            120.0 * n - 120,
        )
        for n in range(3)
    ]

    edges = [
        (event_a[0], event_b[0])
        for event_a, event_b in itertools.combinations_with_replacement(events, 2)
        if event_a[1] == event_b[1]
        and abs(event_a[2] - event_b[2]) <= timedelta(hours=1)
        and haversine_metres(event_a[3:], event_b[3:]) <= 50
    ]
    events_df = frame(
        spark,
        "id bigint, kind string, time timestamp, latitude double, longitude double",
        events,
    )
    grouped_df = with_proximity_group(
        events_df, 50, timedelta(hours=1), direct_comparisons
    )
    assert group_by_label(
        collect_tuples(grouped_df, "id", "group")
    ) == brute_force_components(edges)


def test_nearest_within_handles_antimeridian(spark):
    rng = random.Random(0)

    def generate_coords():
        return rng.uniform(59.95, 60.05), (rng.uniform(-0.1, 0.1)) % 360 - 180

    points = [(point_id, *generate_coords()) for point_id in range(200)]
    places = [(name, *generate_coords()) for name in "bcdefgh"]
    places.append(("a", *places[0][1:]))
    nearest_by_id = {
        point[0]: min(
            (haversine_metres(point[1:], place[1:]), place[0]) for place in places
        )
        for point in points
    }
    expected = [
        (point_id, name, pytest.approx(distance_m))
        for point_id, (distance_m, name) in nearest_by_id.items()
        if distance_m <= 2000
    ]

    coords_schema = "latitude double, longitude double"
    input_dfs = frame(spark, f"id int, {coords_schema}", points), frame(
        spark, f"name string, {coords_schema}", places
    )
    nearest_df = nearest_within(*input_dfs, 2000)
    assert 0 < len(expected) < len(points)
    assert collect_tuples(nearest_df) == expected


def test_row_index_follows_id_order_with_skewed_ids(spark):
    rng = random.Random(0)
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 18, 42, 63)
        for _ in range(100)
    }
    indexed_df = with_row_index(
        frame(spark, "id bigint", [(row_id,) for row_id in ids]), "id"
    )
    assert collect_tuples(indexed_df, "position", "id") == list(enumerate(sorted(ids)))


@pytest.mark.parametrize("n", [0, 3, 4, 7, 8])
def test_first_by_id_returns_lowest_ids_across_block_boundaries(spark, n):
    ids = [-(2**63), -1, 65_535, 65_536, 65_537, 2**40, 2**63 - 1]
    first_n_df = first_by_id(
        frame(spark, "id bigint", [(row_id,) for row_id in reversed(ids)]), "id", n
    )
    assert [row_id for (row_id,) in collect_tuples(first_n_df)] == ids[:n]


def test_merge_intervals_treats_max_gap_as_inclusive(spark):
    intervals = [
        ("08:00", "11:00"),
        ("08:40", "08:50"),
        ("10:00", "10:05"),
        ("11:30", "11:30"),
        ("12:00:01", "12:10"),
    ]
    df = frame(
        spark,
        "key string, start timestamp, end timestamp",
        [(None, at(start), at(end)) for start, end in intervals],
    )
    merged_df = merge_intervals(df, ["key"], "start", "end", timedelta(minutes=30))
    assert collect_tuples(merged_df) == [
        (None, at("08:00"), at("11:30")),
        (None, at("12:00:01"), at("12:10")),
    ]


def test_state_periods_span_hour_boundaries(spark):
    rng = random.Random(0)
    observations = []
    expected = []
    for key, count in (("busy", 400), ("steady", 30), ("single", 1)):
        times = sorted(
            at("00:00") + timedelta(minutes=minute)
            for minute in rng.sample(range(3000), count)
        )
        states = rng.choices(["open", "closed", None], [8, 1, 1], k=count)
        observations += [
            (key, time, state) for time, state in zip(times, states, strict=True)
        ]
        starts = [
            next(run)
            for _, run in itertools.groupby(
                zip(states, times, strict=True), lambda pair: pair[0]
            )
        ]
        ends = [time for _, time in starts[1:]] + [None]
        expected += [
            (key, n, *start, end)
            for n, (start, end) in enumerate(zip(starts, ends, strict=True), 1)
        ]
    df = frame(spark, "key string, time timestamp, state string", observations)
    periods_df = state_periods(df, "key", "time", ["state"])
    assert collect_tuples(periods_df) == sorted(expected)


def test_null_safe_full_join_matches_null_keys(spark):
    left_df = frame(spark, "key string, a int", [(None, 1), ("left", 2)])
    right_df = frame(spark, "key string, b int", [(None, 3), ("right", 4)])
    joined_df = null_safe_join(left_df, right_df, ["key"], "full")
    assert collect_tuples(joined_df) == [
        (None, 1, 3),
        ("left", 2, None),
        ("right", None, 4),
    ]


def test_broadcast_hint_is_applied_only_within_size_limit(spark):
    df = frame(spark, "text string", [("x" * 100,)] * 10)
    assert broadcast_if_small(df, max_bytes=500) is df
    assert broadcast_if_small(df, max_bytes=5000) is not df
