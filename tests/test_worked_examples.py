"""Test quality checks and reports against hand-calculated results, covering ties, nulls and boundary values.

The malformed payloads are synthetic.
"""

from datetime import date

import pytest

from civicmart.analytics import jobs as analytics
from civicmart.drift import jobs as drift
from civicmart.models import jobs as models
from civicmart.quality import jobs as quality
from civicmart.sources.inputs import SCHEMAS
from tests.samples import (
    add_file,
    at,
    epoch,
    forecast,
    request,
    snapshot,
    trip,
    trips,
    collect_tuples,
)

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
TEN = "2024-03-04T10:00"
ELEVEN = "2024-03-04T11:00"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given feed snapshots and table rows, and collect the selected columns (all by default)."""

    def run_job(job, *columns, **inputs):
        for table in SCHEMAS:
            snapshots = [
                snapshot(*pair)
                for pair in inputs.get(table.removeprefix("raw_"), [])
                if table.startswith("raw_")
            ]
            add_file(tmp_path, table, snapshots or inputs.get(table, []))
        return collect_tuples(job(spark, str(tmp_path)), *columns)

    return run_job


def make_trip_update(
    reported_at, stop_sequence, arrival_at, route="A", stop_id="s", delay=0
):
    """Build an entity for trip ``t`` with one complete stop arrival prediction."""
    entity = trip("t", route, reported_at, **{stop_id: delay})
    entity["TripUpdate"]["Trip"] |= {"StartDate": "20240304", "DirectionId": "1"}
    entity["TripUpdate"]["StopTimeUpdates"][0] |= {"StopSequence": stop_sequence}
    entity["TripUpdate"]["StopTimeUpdates"][0]["Arrival"] |= {"Time": epoch(arrival_at)}
    return entity


def test_forecast_history_pads_short_arrays_and_keeps_superseded_hours(run):
    weather = [("08:00", forecast([TEN, None, ELEVEN], temperature_2m=[1, 2]))]
    weather += [("09:00", forecast([TEN], temperature_2m=["3", 4]))]
    assert run(
        models.forecast_history, "recorded_at", "temperature_c", weather=weather
    ) == [
        (at("10:00"), 1.0),
        (at("10:00"), 3.0),
        (at("11:00"), None),
    ]


def test_stop_update_history_keeps_duplicates_and_skips_non_array_entities(run):
    payload = trips(trip("t", None, "08:00", s=1.5), trip(None, "A", "08:00", s=1))
    double_encoded = {
        "Entities": ' [{"TripUpdate": {"Trip": {"TripId": "x"}, "StopTimeUpdates": [{}]}}]'
    }
    transit = [("09:00", payload), ("09:00", payload), ("09:00", double_encoded)]
    assert (
        run(
            models.stop_update_history,
            "trip_id",
            "arrival_delay_seconds",
            transit=transit,
        )
        == [("t", None)] * 2
    )


@pytest.mark.parametrize(
    "job", [models.request_history, models.stg_incidents], ids=lambda job: job.__name__
)
def test_numeric_request_ids_stay_distinct_and_malformed_json_is_skipped(run, job):
    ids = ["1.1", "1.10", "101003771845.0", "1e3"]
    payload = (
        "["
        + ",".join(f'{{"service_request_id": {request_id}}}' for request_id in ids)
        + "]"
    )
    incidents = [("09:00", payload), ("09:00", '[{"service_request_id":"junk"}],"x":1')]
    assert run(job, "service_request_id", incidents=incidents) == [
        (request_id,) for request_id in ids
    ]


def test_hourly_load_includes_hours_without_snapshots(run):
    columns = ("date_hour", "is_rush_hour", "weather_snapshots", "transit_snapshots")
    assert run(
        quality.hourly_load_profile,
        *columns,
        weather=[("09:59:59", {})] * 2,
        transit=[("11:00", "?")],
    ) == [
        (at("09:00"), True, 2, 0),
        (at("10:00"), False, 0, 0),
        (at("11:00"), False, 0, 1),
    ]


def test_distinguishes_replayed_payloads_from_exact_duplicates(run):
    weather = [
        ("09:00", "a"),
        ("09:00", "a"),
        ("09:00", "b"),
        ("2024-03-05", "a"),
        ("2024-03-05", "a"),
    ]
    assert run(quality.repeated_snapshots, weather=weather) == [
        ("weather", MONDAY, 3, 2, 0, 1),
        ("weather", TUESDAY, 2, 0, 1, 1),
    ]


def test_corrections_include_reverted_values_and_departure_delay_changes(run):
    def make_departure_update(delay):
        entity = trip("departs", "A", "08:00", s=0)
        entity["TripUpdate"]["StopTimeUpdates"][0]["Departure"] = {"Delay": delay}
        return entity

    tied_entities = (trip("tied", "A", "08:00", s=0), trip("tied", "B", "08:00", s=0))
    transit = [
        (
            time,
            trips(
                trip("returns", route, "08:00", s=0),
                make_departure_update(delay),
                *tied_entities,
            ),
        )
        for time, route, delay in (
            ("09:00", "A", 1),
            ("10:00", "B", 1),
            ("11:00", "A", 900),
        )
    ]
    columns = (
        "trip_id",
        "first_route_id",
        "route_id",
        "first_departure_delay_seconds",
        "departure_delay_seconds",
    )
    assert run(
        quality.transit_corrections, *columns, "deliveries", "variants", transit=transit
    ) == [
        ("departs", "A", "A", 1, 900, 3, 2),
        ("returns", "A", "A", None, None, 3, 2),
    ]


def test_canonical_spelling_is_chosen_by_frequency_then_sort_order(run):
    routes = trips(
        *(
            trip(str(n), route, "08:00", s=0)
            for n, route in enumerate(["7t", "7t", "07T", "0", None])
        )
    )
    requests = [request("a", neighborhood="North "), request("b", neighborhood="NORTH")]
    assert run(
        quality.dimension_spelling_variants,
        transit=[("09:00", routes)],
        incidents=[("09:00", requests)],
    ) == [
        ("dim_neighborhood", "North ", "NORTH", 1),
        ("dim_route", "07T", "7t", 1),
    ]


def test_weather_profile(run):
    current = {
        "current_weather": {
            "temperature": "9.5",
            "windspeed": "calm",
            "weathercode": 3.5,
        }
    }
    weather = [
        (
            "09:00",
            current
            | forecast([None, TEN], precipitation=[0.5], relative_humidity_2m=[]),
        )
    ]
    weather += [("10:00", '{"hourly": {"time": []}},"x":1')]
    assert run(quality.profile_weather_payloads, weather=weather) == [
        (at("09:00"), 2, 9.5, None, None, None, 0.5),
        (at("10:00"), *[None] * 6),
    ]


def test_transit_profile(run):
    payload = '{"Entities":[{"Id":1.50,"TripUpdate":{"Trip":{"TripId":" t","RouteId":{}},"StopTimeUpdates":[]}}]}'
    transit = [
        ("09:00", payload),
        ("10:00", trips(None, trip("t", "A", 0, s=0))),
        ("11:00", {"Entities": " [{}]"}),
    ]
    assert run(quality.profile_transit_payloads, transit=transit) == [
        (at("09:00"), 1, "1.50", " t", None, 0),
        (at("10:00"), 2, *[None] * 4),
        (at("11:00"), *[None] * 5),
    ]


def test_incident_profile(run):
    incidents = [
        ("09:00", '[{"service_request_id": 1e3}, 7]'),
        ("10:00", [0] * 50_000),
        ("11:00", '[{}],"x":1'),
    ]
    columns = ("ingested_at", "record_count", "maybe_truncated", "first_request_id")
    assert run(quality.profile_incident_payloads, *columns, incidents=incidents) == [
        (at("09:00"), 2, False, "1e3"),
        (at("10:00"), 50_000, True, None),
        (at("11:00"), None, False, None),
    ]


def test_payload_shapes(run):
    snapshots = {
        "weather": [
            ("09:00", {"current_weather": None, "hourly": 1}),
            ("09:00", {"hourly": {}}),
        ],
        "transit": [("09:00", trips()), ("09:00", {"Entities": " []"})],
        "incidents": [("09:00", " [ ] "), ("09:00", {}), ("09:00", '[],"x":1')],
    }
    assert run(
        quality.payload_shape_check, "feed", "problem", "verdict", **snapshots
    ) == [
        ("incidents", "empty", "warning"),
        ("incidents", "not_array", "failed"),
        ("incidents", "not_json", "failed"),
        ("transit", None, "ok"),
        ("transit", "entities_not_array", "failed"),
        ("weather", None, "ok"),
        ("weather", "missing_fields", "failed"),
    ]


def test_null_checks_report_each_failing_column_and_ignore_superseded_rows(run):
    initial = [
        request("twice", None, requested_datetime=None),
        request("mended", None),
        request("blank", ""),
    ]
    snapshots = {
        "weather": [("09:00", forecast([TEN]))],
        "incidents": [("09:00", initial), ("10:00", [request("mended")])],
    }
    assert run(
        quality.failing_staged_rows,
        "model",
        "column_name",
        "record_id",
        "event_time",
        **snapshots,
    ) == [
        ("stg_incidents", "requested_datetime", "twice", None),
        ("stg_incidents", "status", "twice", None),
        ("stg_weather", "temperature_c", None, at("10:00")),
    ]


def test_every_version_is_dropped_superseded_or_kept(run):
    initial = [request("a", lat="x", long={}), request("b"), request(None, long=""), 7]
    incidents = [
        ("09:00", initial),
        ("10:00", []),
        ("2024-03-05", [request("a")]),
        ("2024-03-05", [request("a")]),
    ]
    assert run(quality.staging_row_accounting, incidents=incidents) == [
        ("incidents", MONDAY, 2, 1, 4, 2, 1, 1, 2),
        ("incidents", TUESDAY, 2, 0, 2, 0, 1, 1, 0),
    ]


def test_duplicate_request_ids_use_exact_matching(run):
    rows = [
        ("", "Open"),
        ("", "open"),
        ("", None),
        ("1", "Open"),
        ("01", "Open"),
        (None, "Open"),
        (None, "Open"),
    ]
    provider_rows = [
        {"row_id": n, "service_request_id": key, "status_description": status}
        for n, (key, status) in enumerate(rows)
    ]
    assert run(quality.repeated_request_ids, provider_requests=provider_rows) == [
        ("", 3, 0, 2, 2)
    ]


def test_reconciliation_uses_latest_provider_row(run):
    rows = [
        ("a", "OPEN", "10:00"),
        ("a", "Closed", None),
        ("b", "Open", "10:00"),
        ("b", "Open ", "10:00"),
    ]
    rows += [("c", None, None), ("d", "Open", None)]
    provider_rows = [
        {
            "row_id": n,
            "service_request_id": key,
            "status_description": status,
            "updated_datetime": time and at(time),
        }
        for n, (key, status, time) in enumerate(rows)
    ]
    requests = [request("a"), request("b"), request("c", None), request("e")]
    assert run(
        quality.reconcile_incidents,
        provider_requests=provider_rows,
        incidents=[("09:00", requests)],
    ) == [
        (None, 2, 1, 1, 0),
        (MONDAY, 0, 0, 0, 1),
    ]


def test_poll_interval_includes_start_and_excludes_end(run):
    weather = [(time, {}) for time in ("09:14:59.999999", "09:15", "10:00")]
    incidents = [(time, []) for time in ("01:59:59", "2024-03-05 02:00")]
    assert run(quality.poll_gaps, weather=weather, incidents=incidents) == [
        ("incidents", at("02:00"), at("2024-03-05 02:00"), 1),
        ("weather", at("09:30"), at("10:00"), 2),
    ]


def test_poll_run_outcomes(run):
    attempts = [
        (1, 1, 200, b"1"),
        (1, 2, 200, b"1"),
        (2, 1, 200, b"{"),
        (2, 2, 200, b"1"),
        (3, 1, None, None),
    ]
    responses = [
        (
            n,
            "weather",
            run_id,
            at("23:59" if attempt == 1 else "2024-03-05"),
            attempt,
            at("2024-03-05"),
            status,
            body,
        )
        for n, (run_id, attempt, status, body) in enumerate(attempts)
    ]
    assert run(quality.poll_run_outcomes, feed_responses=responses) == [
        ("weather", MONDAY, 3, 5, 1, 1, 1, 1)
    ]


def test_lateness_is_floored_and_bucketed(run):
    times = (
        "07:59:59.5",
        "08:14:59.9",
        "08:14:59.9",
        "08:15",
        "09:00",
        "2024-03-05 08:00",
    )
    transit = [(time, trips(trip("t", "A", "08:00", s1=0, s2=0))) for time in times]
    assert run(quality.transit_report_lateness, transit=transit) == [
        (MONDAY, "early", 1, 0, -1),
        (MONDAY, "under_15m", 0, 1, 899),
        (MONDAY, "under_1d", 0, 1, 3600),
        (MONDAY, "under_1h", 0, 1, 900),
        (TUESDAY, "longer", 0, 1, 86_400),
    ]


def test_schema_drift_reports_nulls_as_missing_objects_as_retyped_and_nested_fields_as_added(
    run,
):
    expected_fields = [("incidents", f"[].{key}", "string") for key in "abc"]
    payload = [{"a": "fine", "b": None, "c": {"d": 1}, "e": []}, {"c": 2}]
    assert run(
        drift.schema_drift_report,
        expected_fields=expected_fields,
        incidents=[("09:00", payload)] * 2,
    ) == [
        ("incidents", MONDAY, "[].b", "missing", 0, 0),
        ("incidents", MONDAY, "[].c", "retyped", 4, 2),
        ("incidents", MONDAY, "[].c.d", "added", 2, 2),
    ]


def test_suggested_renames_preserve_raw_keys_and_require_half_the_values_to_match(run):
    expected_fields = [("incidents", f"[].{key}", "string") for key in "ab"]
    payload = [
        {"a": "[1]", "b": "[1]"},
        {"[x]": "[1]"},
        {"[x]": "2"},
        {"y": "[1]", "a": "3"},
    ]
    payload += [{"z": "4", "n": 5}, ' {"w": "4"}']
    assert run(
        drift.suggest_field_renames,
        expected_fields=expected_fields,
        incidents=[("09:00", payload)],
    ) == [
        ("[x]", 2, "a", 0.5),
        ("y", 1, "b", 1.0),
        ("z", 1, None, None),
    ]


def test_transit_star_lookup_keeps_facts_without_dimension_rows(run):
    payload = trips(
        trip("t", "A", "09:30", s=0),
        trip("t", "A", "2027-01-01 00:00", s=0),
        trip("t", None, None, s=0),
    )
    columns = ("date_hour", "day_of_week", "is_rush_hour", "route_first_seen")
    assert run(
        analytics.transit_star_lookup, *columns, transit=[("09:00", payload)]
    ) == [
        (None, None, None, None),
        (at("09:00"), "Monday", True, at("09:30")),
        (at("2027-01-01"), None, None, at("09:30")),
    ]


def test_incident_star_lookup_does_not_duplicate_facts(run):
    requests = [
        request("a", lat="1"),
        request("b", lat="2", requested_datetime="2023-12-31T23:59:59"),
    ]
    columns = (
        "date",
        "incident_count",
        "is_weekend",
        "avg_latitude",
        "neighborhood_incident_count",
    )
    assert run(
        analytics.incident_star_lookup, *columns, incidents=[("09:00", requests)]
    ) == [
        (date(2023, 12, 31), 1, None, 1.5, 2),
        (MONDAY, 1, False, 1.5, 2),
    ]


def test_stop_arrivals_use_latest_complete_report_regardless_of_ingestion_order(run):
    initial = trips(
        make_trip_update("08:10", 1, "08:20"),
        make_trip_update("08:10", 9, "08:50"),
        make_trip_update("08:15", 1, "08:21", route=None),
    )
    transit = [
        ("09:00", initial),
        ("10:00", trips(make_trip_update("08:00", 1, "08:30"))),
    ]
    assert run(
        analytics.stop_arrivals,
        "stop_sequence",
        "stop_id",
        "arrival_at",
        transit=transit,
    ) == [
        (1, "s", at("08:20")),
        (9, "s", at("08:50")),
    ]


def test_prediction_errors_are_grouped_by_final_route_and_floored_lead_time(run):
    earlier = [
        make_trip_update("08:00", 1, "08:09:59"),
        make_trip_update("08:06", 1, "08:11"),
        make_trip_update("08:08", 1, "08:07:59"),
    ]
    payload = trips(
        *earlier,
        make_trip_update("08:09", 1, "08:10", route="B"),
        make_trip_update("08:09", 1, "08:30"),
    )
    assert run(
        analytics.arrival_prediction_error,
        transit=[("09:00", payload), ("10:00", trips(*earlier))],
    ) == [
        ("B", -5, 1, -121.0, 121.0),
        ("B", 5, 2, 29.5, 30.5),
    ]


def test_worst_stops_break_ties_by_row_count_then_stop_id(run):
    entities = [
        trip("t", "A", "08:00", a=5, B=5, c=5, d=9, e=-1, f=-2, g=None),
        trip("u", "A", "08:00", c=5),
    ]
    entities += [trip(trip_id, "Z", "08:00", d=None) for trip_id in "vw"]
    columns = ("place", "stop_id", "is_primary_route")
    assert run(
        analytics.worst_stops_per_route, *columns, transit=[("09:00", trips(*entities))]
    ) == [
        (1, "d", False),
        (2, "c", True),
        (3, "B", True),
        (4, "a", True),
        (5, "e", True),
    ]


def test_rush_hour_punctuality_aggregates_updates_across_hours(run):
    entities = [
        trip("t", "A", "07:00", a=-60, b=300),
        trip("t", "A", "09:59:59", a=360),
        trip("t", "A", "10:00", a=-61),
    ]
    assert run(
        analytics.rush_hour_punctuality,
        transit=[("09:00", trips(*entities, trip("t", "A", None, a=0)))],
    ) == [
        ("A", None, None, 1, 0.0, 100.0),
        ("A", False, False, 1, -61.0, 0.0),
        ("A", False, True, 3, 200.0, 66.67),
    ]


def test_disruption_spans_midnight_but_ends_at_missing_or_half_on_time_hour(run):
    late = [
        trip("t", "A", time, s=400 + n)
        for n, time in enumerate(["23:00", *(f"2024-03-05 0{h}:00" for h in "024")])
    ]
    payload = trips(*late, trip("t", "A", "2024-03-05 03:00", s=0, late=900))
    columns = ("first_hour", "hours", "max_delay_seconds")
    assert run(
        analytics.route_disruption_spells, *columns, transit=[("09:00", payload)]
    ) == [
        (at("23:00"), 2, 401),
        (at("2024-03-05 02:00"), 1, 402),
        (at("2024-03-05 04:00"), 1, 403),
    ]


def test_rollup_grain_distinguishes_subtotals_from_null_groups(run):
    requests = [
        request("a"),
        request(
            "b", "closed", requested_datetime="2024-03-10T23:59:59", service_name=None
        ),
    ]
    requests += [request("c", None, requested_datetime=None)]
    assert run(analytics.incident_weekly_rollup, incidents=[("09:00", requests)]) == [
        ("neighborhood", None, "North", None, 1, 0, 0),
        ("neighborhood", MONDAY, "North", None, 2, 1, 1),
        ("service", None, "North", "Graffiti", 1, 0, 0),
        ("service", MONDAY, "North", None, 1, 0, 1),
        ("service", MONDAY, "North", "Graffiti", 1, 1, 0),
        ("total", None, None, None, 3, 1, 1),
        ("week", None, None, None, 1, 0, 0),
        ("week", MONDAY, None, None, 2, 1, 1),
    ]


def test_top_service_share_denominator_includes_lower_ranked_services(run):
    pairs = [
        *(("North", service) for service in ["d", "d", "a", "B", "c", None]),
        *[("South", "a")] * 5,
        (None, "a"),
    ]
    requests = [
        request(str(n), neighborhood=area, service_name=service)
        for n, (area, service) in enumerate(pairs)
    ]
    assert run(
        analytics.top_services_per_neighborhood, incidents=[("09:00", requests)]
    ) == [
        ("North", 1, "d", 2, 0.4, 0.2),
        ("North", 2, "B", 1, 0.2, 0.1),
        ("North", 3, "a", 1, 0.2, 0.6),
        ("South", 1, "a", 5, 1.0, 0.6),
    ]


def test_forecast_errors_count_duplicates_and_require_positive_lead_time(run):
    def make_poll(time, forecast_temp, observed_temp=None):
        return time, forecast([TEN, ELEVEN], temperature_2m=[forecast_temp, 99]) | {
            "current_weather": {"temperature": observed_temp}
        }

    weather = [
        make_poll("09:00", 13),
        *[make_poll("09:00:01", 10)] * 3,
        make_poll("09:30", 6),
        make_poll("10:00", 50, "9"),
        make_poll("10:59", 50, 11),
    ]
    assert run(analytics.forecast_error_by_lead, weather=weather) == [
        (0, 4, 1.0, 2.0),
        (1, 1, 3.0, 3.0),
    ]


def test_rain_class_boundaries(run):
    hours = [f"2024-03-04T1{hour}:00" for hour in range(4)]
    entities = [trip("t", "A", f"1{hour}:59", s=100 * hour) for hour in range(5)] + [
        trip("t", "A", None, s=500)
    ]
    weather = [("09:00", forecast(hours, precipitation=[0, 2.49, 2.5]))]
    assert run(
        analytics.delay_by_weather,
        weather=weather,
        transit=[("09:00", trips(*entities))],
    ) == [
        ("A", "dry", 1, 1, 0.0, 100.0),
        ("A", "heavy", 1, 1, 200.0, 100.0),
        ("A", "light", 1, 1, 100.0, 100.0),
        ("A", "unknown", 3, 2, 400.0, 33.33),
    ]


def test_hourly_overview_includes_hours_present_in_any_feed(run):
    snapshots = {
        "weather": [
            ("09:00", forecast(["2024-03-04T08:30", TEN], temperature_2m=[1, 2]))
        ],
        "transit": [
            (
                "09:00",
                trips(
                    trip("t", None, "10:59", a=0, b=301),
                    trip("u", "A", "2027-01-01 00:00", a=None),
                ),
            )
        ],
        "incidents": [
            (
                "09:00",
                [
                    request("a", neighborhood=None),
                    request("b", requested_datetime=None),
                ],
            )
        ],
    }
    assert run(analytics.city_hourly_overview, **snapshots) == [
        (at("08:00"), True, None, None, 0, 0, None, 0),
        (at("10:00"), False, 2.0, None, 2, 1, 50.0, 1),
        (at("2027-01-01"), None, None, None, 0, 0, None, 0),
    ]
