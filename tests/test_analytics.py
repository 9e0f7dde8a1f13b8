"""Test edge cases of the analytics reports against hand-computed results."""

from datetime import UTC, date, timedelta

import pytest

from civicmart.analytics import (
    arrivals,
    demand,
    incidents,
    network,
    places,
    punctuality,
    weather,
)
from civicmart.models.staging import STG_WEATHER
from tests.samples import at, forecast, frame, raw, request, collect_tuples


def updates(spark, rows):
    return frame(
        spark,
        "route_id string, recorded_at timestamp, arrival_delay_seconds bigint",
        rows,
    )


def make_arrivals(spark, *rows):
    """Build arrivals for one route and day from (trip, stop sequence, stop, seconds after 08:00, delay) tuples."""
    schema = (
        "trip_id string, stop_sequence bigint, stop_id string, arrival_at timestamp, arrival_delay_seconds bigint, "
        "route_id string, direction_id bigint, start_date string"
    )
    records = [
        (*keys, at("08:00") + timedelta(seconds=offset), delay, "A", 0, "day")
        for *keys, offset, delay in rows
    ]
    return frame(spark, schema, records)


def make_provider_requests(spark, rows):
    """Build provider requests for one neighborhood from (request time, status, update time) tuples."""
    columns = ("requested_datetime", "status_description", "updated_datetime")
    records = [
        dict(zip(columns, row, strict=True), neighborhoods_sffind_boundaries="North")
        for row in rows
    ]
    return frame(spark, "provider_requests", records)


def test_percentiles_use_nearest_rank(spark):
    rows = [("A", None, delay) for delay in range(1, 11)] + [
        (None, None, -5),
        (None, None, 7),
        (None, None, None),
    ]
    assert collect_tuples(
        punctuality.compute_delay_percentiles(updates(spark, rows))
    ) == [(None, 2, -5, 7, 7), ("A", 10, 5, 9, 10)]


def test_rolling_punctuality_uses_calendar_days_and_weights_by_update_count(spark):
    rows = [("A", at("2024-03-01"), 0)] * 3 + [
        ("A", at("2024-03-07"), 999),
        ("A", at("2024-03-08"), 0),
    ]
    rolling_df = punctuality.compute_rolling_punctuality(updates(spark, rows))
    assert [
        row[1:]
        for row in collect_tuples(
            rolling_df, "date", "stop_update_count_7d", "on_time_pct_7d"
        )
    ] == [
        (3, 100.0),
        (4, 75.0),
        (2, 50.0),
    ]


def test_simultaneous_arrivals_have_zero_headway(spark):
    same_stop_rows = [
        (f"t{n}", 1, "s", offset, 0) for n, offset in enumerate([0, 0, 119, 239])
    ]
    arrivals_df = make_arrivals(spark, *same_stop_rows, ("t", 2, "z", 0, 0))
    assert collect_tuples(arrivals.headways(arrivals_df)) == [
        ("A", 0, "s", 3, pytest.approx(239 / 3), 120, 2)
    ]


def test_passages_skip_sequence_gaps_but_span_bucket_boundaries(spark):
    stops = [
        (1023, "a", 0, 10),
        (1024, "b", 60, 4),
        (1025, "c", 50, 9),
        (1027, "d", 99, 0),
    ]
    arrivals_df = make_arrivals(spark, *(("t", *stop) for stop in stops))
    assert collect_tuples(arrivals.passages(arrivals_df)) == [
        ("A", "a", "b", 60, -6),
        ("A", "b", "c", -10, 5),
    ]


def test_edge_cost_is_lower_median_of_positive_travel_times(spark):
    trips = [
        ((f"t{secs}", 1, "a", 0, 0), (f"t{secs}", 2, "b", secs, 0))
        for secs in (-5, 0, 10, 20, 30, 40)
    ]
    edges_df = network.build_travel_time_edges(
        make_arrivals(spark, *(stop for trip in trips for stop in trip))
    )
    assert collect_tuples(edges_df, "src", "dst", "cost") == [("a", "b", 20)]


def test_trip_and_stop_with_same_id_are_not_connected(spark):
    pairs = [("1", "a"), ("1", "b"), ("a", "c"), ("2", None), ("3", "")]
    trip_stops_df = frame(spark, "trip_id string, stop_id string", pairs)
    assert collect_tuples(network.find_stop_components(trip_stops_df)) == [
        ("", "", 1),
        ("a", "a", 2),
        ("b", "a", 2),
        ("c", "c", 1),
    ]


def test_resolution_time_uses_first_closure_and_excludes_reopened_requests(spark):
    def make_version(request_id, status, hour):
        return request(
            request_id, status, updated_datetime=f"2024-03-04T{hour:02}:00:00"
        )

    raw_df = raw(
        spark,
        (
            "2024-03-05",
            [
                make_version("edited", "Closed", 12),
                make_version("back", "Closed", 11),
                make_version("odd", "Closed", 9),
            ],
        ),
        (
            "2024-03-06",
            [
                make_version("edited", "CLOSED", 20),
                make_version("back", "Reopened", 13),
            ],
        ),
    )
    assert collect_tuples(incidents.build_trends_with_resolution(raw_df)) == [
        (date(2024, 3, 4), "North", "Graffiti", 3, 2.0, 1, 2)
    ]


def test_neighborhood_change_restates_old_and_new_groups(spark):
    raw_df = raw(
        spark,
        ("12:00", [request("moves"), request("stays", neighborhood="West")]),
        ("12:00:00.000001", [request("moves", "Closed", "South")]),
    )
    restated_df = incidents.find_restatements(
        raw_df, at("12:00").replace(tzinfo=UTC)
    ).drop("date", "service_name")
    assert collect_tuples(restated_df) == [("North", 1, 0, 0, 0), ("South", 0, 1, 0, 1)]


def test_backlog_fills_date_gaps_and_is_never_negative(spark):
    opened = at("2024-03-01")
    rows = [
        (opened, "closed", at("2024-03-03")),
        (opened, "Closed", at("2024-02-01")),
        (opened, "Closed ", opened),
    ]
    assert [
        row[2:]
        for row in collect_tuples(
            demand.compute_daily_backlog(make_provider_requests(spark, rows))
        )
    ] == [(3, 1, 2), (0, 0, 2), (0, 1, 1)]


@pytest.mark.parametrize(
    ("day", "count", "is_spike"),
    [(28, 4, True), (28, 3, False), (27, 99, False), (29, 3, True)],
)
def test_spike_requires_four_weeks_of_history_and_count_above_3x_mean(
    spark, day, count, is_spike
):
    start = at("2024-01-01")
    rows = [(start, None, None)] * 28 + [
        (start + timedelta(days=day), None, None)
    ] * count
    assert demand.detect_spikes(make_provider_requests(spark, rows)).count() == is_spike


def test_diagonally_adjacent_dense_cells_form_one_hotspot(spark):
    dense = [(-0.0005, 0.0015), (0.0005, 0.0005), (0.0005, -0.0015)]
    sparse = [(1.0 + offset, 1.0) for offset in range(6)]
    points_df = frame(spark, "latitude double, longitude double", dense * 4 + sparse)
    assert collect_tuples(places.detect_hotspots(points_df)) == [
        (-1, 1, 4, -1, 1, 2, 8),
        (0, -2, 4, 0, -2, 1, 4),
        (0, 0, 4, -1, 1, 2, 8),
    ]


def test_forecast_as_of_join_has_microsecond_precision(spark):
    temp_by_ingest_time = {
        "2024-02-01": 1,
        "08:10:00": 2,
        "08:10:00.000001": 3,
        "08:30": None,
        "08:59:59.5": 4,
    }
    snapshots = [
        (time, forecast(["2024-03-04T08:00"], temperature_2m=[temp]))
        for time, temp in temp_by_ingest_time.items()
    ]
    expected = {
        "08:00": 1,
        "08:09:59": 1,
        "08:10:00": 2,
        "08:10:01": 3,
        "08:59:59": None,
        "09:00": None,
    }
    reports_df = frame(
        spark, "recorded_at timestamp", [(at(time),) for time in expected]
    )
    joined_df = weather.join_forecast_as_of_report(
        reports_df, STG_WEATHER.versions(raw(spark, *snapshots))
    )
    assert collect_tuples(joined_df, "recorded_at", "temperature_c") == [
        (at(time), temp) for time, temp in expected.items()
    ]


def test_rain_correlation_zero_fills_missing_days_and_is_null_for_constant_counts(
    spark,
):
    days = [at("2024-03-01") + timedelta(days=n) for n in range(3)]
    rain = [
        (day + timedelta(hours=hour), 0.1 * n)
        for n, day in enumerate(days)
        for hour in range(24)
    ]
    counts = {"drains": (0, 1, 2), "dust": (4, 2, 0), "steady": (1, 1, 1)}
    requests = [
        (name, day)
        for name in counts
        for n, day in enumerate(days)
        for _ in range(counts[name][n])
    ]
    correlation_df = weather.compute_rain_correlation(
        frame(spark, "service_name string, requested_datetime timestamp", requests),
        frame(spark, "recorded_at timestamp, precipitation_mm double", rain),
    )
    assert collect_tuples(correlation_df) == [
        ("drains", 3, 3, pytest.approx(1)),
        ("dust", 3, 6, pytest.approx(-1)),
        ("steady", 3, 3, None),
    ]
