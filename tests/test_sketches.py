"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from civicmart.analytics import jobs, sketches
from tests.compare import expected
from tests.samples import read_rows, collect_tuples


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, sample_data, messy_dir):
    return str(sample_data / "sf0.01") if request.param == "sample" else messy_dir


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    groups = defaultdict(list)
    for row in expected("stg_transit", data_dir).to_pylist():
        if row["route_id"] is not None and row["recorded_at"] is not None:
            week = row["recorded_at"].date() - timedelta(
                days=row["recorded_at"].weekday()
            )
            for key in (
                ("route_week", row["route_id"], week),
                ("week", None, week),
                ("total", None, None),
            ):
                groups[key].append(row)

    def expected_distinct_count(rows, column):
        return pytest.approx(len({row[column] for row in rows} - {None}), rel=0.05)

    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(jobs.approx_trip_counts(spark, data_dir))
    }
    assert estimates == {
        key: (
            len(rows),
            expected_distinct_count(rows, "trip_id"),
            expected_distinct_count(rows, "stop_id"),
        )
        for key, rows in groups.items()
    }


def test_sketches_have_bounded_size_and_count_recurring_trips_once(spark):
    updates = spark.range(600_000).selectExpr(
        "string(id % 200000) AS trip_id",
        "'A' AS route_id",
        "string(NULL) AS stop_id",
        "timestamp_seconds(id div 200000 * 86400) AS recorded_at",
    )
    daily_sketches = sketches.daily_route_sketches(updates)
    assert max(len(row.trips) for row in daily_sketches.collect()) < 17_000
    total = (
        sketches.estimate_distinct_trips_and_stops(daily_sketches)
        .filter("grain = 'total'")
        .first()
    )
    assert (total.approx_trips, total.approx_stops) == (
        pytest.approx(200_000, rel=0.03),
        0,
    )


def test_approx_quantiles_are_observed_delays_within_rank_tolerance(spark, data_dir):
    delays = defaultdict(list)
    for row in expected("delays", data_dir).to_pylist():
        delays[row["stop_id"]].append(row["delay"])
    estimates = collect_tuples(jobs.approx_delay_quantiles(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(delays.keys() - {None})
    for stop, count, *quantiles in estimates:
        assert count == len(delays[stop])
        for probability, quantile in zip((0.5, 0.9, 0.95), quantiles, strict=True):
            assert quantile in delays[stop]
            assert (
                sum(delay < quantile for delay in delays[stop]) / count
                <= probability + 0.01
            )
            assert (
                sum(delay <= quantile for delay in delays[stop]) / count
                >= probability - 0.01
            )


def test_approx_quantiles_are_accurate_for_high_volume_stop(spark):
    updates = spark.range(0, 500_000, numPartitions=40).selectExpr(
        "'s' AS stop_id", "id AS arrival_delay_seconds"
    )
    assert sketches.estimate_stop_delay_quantiles(updates).first()[2:] == pytest.approx(
        (250_000, 450_000, 475_000), abs=2_000
    )


def test_frequent_addresses_match_exact_counts(spark, data_dir):
    counts = Counter(
        row["address"]
        for row in read_rows(data_dir, "provider_requests")
        if row["address"] is not None
    )
    expected_rows = [
        (address, n, counts.total())
        for address, n in counts.items()
        if n * 500 >= counts.total()
    ]
    assert collect_tuples(jobs.approx_frequent_addresses(spark, data_dir)) == sorted(
        expected_rows
    )


def test_finds_address_at_frequency_threshold_in_long_tailed_data(spark):
    address_expr = "CASE WHEN id % 500 = 0 THEN 'spread' WHEN id BETWEEN 1 AND 200 THEN 'early' ELSE string(id) END"
    requests = spark.range(0, 100_000, numPartitions=7).selectExpr(
        f"{address_expr} AS address"
    )
    assert collect_tuples(sketches.find_frequent_addresses(requests)) == [
        ("early", 200, 100_000),
        ("spread", 200, 100_000),
    ]
