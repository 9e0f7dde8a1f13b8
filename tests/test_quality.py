"""Tests that data quality checks detect injected defects. The malformed payloads are synthetic."""

import json
import random
from datetime import date, timedelta

import pytest

from civicmart.feeds import INCIDENTS, TRANSIT, WEATHER
from civicmart.models.warehouse import dim_date
from civicmart.quality import anomalies, assertions, jobs, payloads
from tests.samples import (
    add_file,
    at,
    forecast,
    frame,
    raw,
    request,
    trip,
    trips,
    collect_tuples,
)


def test_not_null_counts_rows_and_unique_counts_duplicated_values(spark):
    rows = [("a", ""), ("a", None), ("a", "x"), ("A", "x"), (None, "x"), (None, "x")]
    df = frame(spark, "id string, name string", rows)
    rules = {"things": {"id": assertions.PRIMARY_KEY, "name": assertions.PRIMARY_KEY}}
    assert collect_tuples(assertions.evaluate_assertions({"things": df}, rules)) == [
        ("things", "id", "not_null", 2, False),
        ("things", "id", "unique", 1, False),
        ("things", "name", "not_null", 1, False),
        ("things", "name", "unique", 1, False),
    ]
    with pytest.raises(ValueError, match="not_nul"):
        assertions.evaluate_assertions({"things": df}, {"things": {"id": ["not_nul"]}})


def test_every_check_is_reported_for_empty_models(spark, tmp_path):
    for table in ("raw_weather", "raw_transit", "raw_incidents"):
        add_file(tmp_path, table, [])
    assert (
        collect_tuples(jobs.quality_report(spark, str(tmp_path)), "failures", "passed")
        == [(0, True)] * 22
    )
    assert (
        collect_tuples(
            jobs.star_key_check(spark, str(tmp_path)).drop("fact", "check_name")
        )
        == [(0, 0, 0)] * 6
    )


def test_detects_orphan_foreign_keys_and_duplicate_grain(spark):
    transit_rows = [
        (at("08:00"), "A"),
        (at("2027-01-01"), "a"),
        (at("09:00"), "a"),
        (None, None),
        (None, None),
    ]
    models = {
        "dim_date": dim_date(spark),
        "dim_route": frame(spark, "route_id string", [("A",)]),
        "dim_neighborhood": frame(spark, "neighborhood string", []),
        "fact_transit_performance": frame(
            spark, "date_hour timestamp, route_id string", transit_rows
        ),
        "fact_incident_trends": frame(
            spark,
            "date date, neighborhood string, service_name string",
            [(date(2024, 3, 4), "North", None)],
        ),
    }
    assert collect_tuples(assertions.check_star_keys(models)) == [
        ("fact_incident_trends", "date", 1, 0, 0),
        ("fact_incident_trends", "grain", 1, 0, 0),
        ("fact_incident_trends", "neighborhood", 1, 1, 1),
        ("fact_transit_performance", "date_hour", 5, 1, 1),
        ("fact_transit_performance", "grain", 5, 2, 1),
        ("fact_transit_performance", "route_id", 5, 2, 1),
    ]


def test_reports_unparseable_values_verbatim_and_ignores_extra_measurements(spark):
    raw_payloads = [
        (
            "transit",
            '{"Entities": [null, {"TripUpdate": {"Timestamp": 1797893100.50}}]}',
        ),
        (
            "weather",
            json.dumps(forecast([None, {}], precipitation=[[], "", "surplus"])),
        ),
        ("incidents", '[{"requested_datetime": "today"}'),
    ]
    assert collect_tuples(
        payloads.find_unparseable_values(
            frame(spark, "feed string, raw_data string", raw_payloads)
        )
    ) == [
        ("transit", "Entities[].TripUpdate.Timestamp", 1, "1797893100.50"),
        ("weather", "hourly.precipitation[]", 1, ""),
    ]


def test_flags_snapshot_location_shift_but_not_single_zero_coordinate(spark):
    def make_requests(latitudes):
        return [
            request(str(i), lat=latitude, long="-128")
            for i, latitude in enumerate(latitudes)
        ]

    baseline = [
        (f"10:{minute:02}", make_requests([35 + minute / 1000] * 10))
        for minute in range(30)
    ]
    snapshots = raw(
        spark,
        *baseline,
        ("11:00", make_requests([35] * 9 + [0])),
        ("12:00", make_requests([48] * 10)),
    )
    flagged = anomalies.find_anomalous_snapshots({INCIDENTS: snapshots})
    assert collect_tuples(flagged, "ingested_at", "field") == [
        (at("12:00"), "latitude")
    ]


def test_flags_exactly_the_injected_anomalies(spark):
    rng = random.Random(0)

    def make_transit(minute, size=12, route="A", scale=1):
        time = str(at("00:00") + timedelta(minutes=minute))
        entities = [
            trip(f"t{n}", route, time, a=scale * rng.randrange(200), b=scale * 60)
            for n in range(size)
        ]
        return time, trips(*entities)

    def make_weather(minute, degrees=10):
        values = {"temperature_2m": [degrees + rng.random() for _ in range(24)]}
        hours = [f"2024-03-04T{hour:02}:00" for hour in range(24)]
        return str(at("00:00") + timedelta(minutes=minute)), forecast(hours, **values)

    baseline = [make_transit(100 + minute, rng.randint(10, 14)) for minute in range(60)]
    outliers = [
        make_transit(1, size=0),
        make_transit(2, size=300),
        make_transit(3, route=None),
        make_transit(4, scale=60),
    ]
    transit = raw(spark, *baseline, *[baseline[0]] * 30, *outliers)
    weather = raw(
        spark,
        *(make_weather(100 + minute) for minute in range(40)),
        make_weather(5, degrees=283),
    )
    flagged = anomalies.find_anomalous_snapshots({TRANSIT: transit, WEATHER: weather})
    assert collect_tuples(flagged, "ingested_at", "metric", "field") == [
        (at("00:01"), "volume", "records"),
        (at("00:02"), "volume", "records"),
        (at("00:03"), "null_rate", "route_id"),
        (at("00:04"), "level", "arrival_delay_seconds"),
        (at("00:05"), "level", "temperature_c"),
    ]
    assert flagged.filter("observed BETWEEN normal_low AND normal_high").isEmpty()


def test_volume_anomalies_use_hour_of_day_baseline(spark):
    def make_transit(day, hour, size):
        time = f"2024-03-{day:02} {hour:02}:00"
        return time, trips(*(trip(f"t{n}", "A", time, s=60) for n in range(size)))

    sizes = {3: 4, 5: 20, 8: 100, 12: 50}
    baseline = [
        make_transit(day, hour, size + size * (day % 5) // 10)
        for day in range(1, 21)
        for hour, size in sizes.items()
    ]
    flagged = anomalies.find_anomalous_snapshots(
        {TRANSIT: raw(spark, *baseline, make_transit(21, 8, 5), make_transit(21, 3, 5))}
    )
    assert collect_tuples(flagged, "ingested_at", "metric") == [
        (at("2024-03-21 08:00"), "volume")
    ]
