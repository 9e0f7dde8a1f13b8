"""Tests for the nine staging and warehouse models, using handwritten payloads."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civicmart.models import warehouse
from civicmart.models.staging import (
    STAGING_MODELS,
    STG_INCIDENTS,
    STG_TRANSIT,
    STG_WEATHER,
)
from civicmart.session import setting
from civicmart.sources.inputs import read_raw
from tests.compare import assert_same_rows
from tests.samples import at, forecast, raw, request, trip, trips, collect_tuples

MODELS = pytest.mark.parametrize(
    "model", STAGING_MODELS.values(), ids=lambda model: model.name
)


@pytest.fixture(scope="module")
def transit(spark):
    first_poll = trips(
        trip("t1", "A", "08:10", s1=-61, s2=-60, s3=900),
        trip("t2", "A", "08:40", s1=301, s4=None),
        trip("t3", "B", "09:00", s2="0", s1="late"),
        trip("t4", None, "09:00", s5=10),
        trip(None, "A", "09:00", s9=1),
        trip("t5", "C", "09:00"),
    )
    correction = trips(trip("t1", "A", "08:10", s3=300))
    return STG_TRANSIT.build(
        raw(
            spark,
            ("09:20", correction),
            ("09:05", first_poll),
            ("09:35", {"entity": []}),
        )
    )


@pytest.fixture(scope="module")
def incidents(spark):
    end_of_day_fields = {
        "requested_datetime": "2024-03-04T23:59:59.999",
        "lat": "37.5",
        "long": "-122.5",
    }
    first_pull = [
        request("i1", **end_of_day_fields),
        request("i2", "CLOSED", lat="n/a", long="-122.25"),
        request("i3", None, lat=37.75),
        request("i4", neighborhood={"name": "East"}),
        request(
            "i5",
            "Closed ",
            "South",
            requested_datetime="2024-03-05T00:00:00",
            service_name=None,
        ),
        request(None),
        5,
    ]
    pulls = [
        ("2024-03-05", first_pull),
        ("2024-03-06", [request("i1", "Closed", **end_of_day_fields)]),
        ("2024-03-07", []),
    ]
    return STG_INCIDENTS.build(raw(spark, *pulls))


def test_weather_zips_ragged_arrays_and_keeps_latest_values_even_if_null(spark):
    hours = [f"2024-03-04T0{hour}:00" for hour in range(3)]
    too_short, too_long = [0, 0.25], [4, 5, 6, "x"]
    snapshots = raw(
        spark,
        (
            "00:00",
            forecast(
                hours,
                temperature_2m=[9.5, 9, 8.5],
                precipitation=too_short,
                wind_speed_10m=too_long,
            ),
        ),
        (
            "00:15",
            forecast(
                [hours[1], None],
                temperature_2m=["10.5", 1],
                precipitation=[None],
                wind_speed_10m=[{}],
            ),
        ),
        ("00:30", forecast([])),
    )
    assert collect_tuples(STG_WEATHER.build(snapshots)) == [
        (at("00:00"), 9.5, 0.0, 4.0, None, at("00:00")),
        (at("01:00"), 10.5, None, None, None, at("00:15")),
        (at("02:00"), 8.5, None, 6.0, None, at("00:00")),
    ]


def test_deduplication_breaks_ties_by_greatest_values_with_nulls_lowest(spark):
    tied_trips = [
        trip("t", route, "08:00", s=delay)
        for route, delay in [(None, 9), ("A", 9), ("B", None), ("B", -5)]
    ]
    staged_df = STG_TRANSIT.build(raw(spark, ("09:00", trips(*tied_trips))))
    assert collect_tuples(staged_df, "route_id", "arrival_delay_seconds") == [("B", -5)]


def test_transit_fact_uses_inclusive_on_time_bounds_and_corrected_delays(transit):
    assert transit.count() == 8
    assert collect_tuples(warehouse.fact_transit_performance(transit)) == [
        (at("08:00"), "A", 120.0, 301, 2, 4, 50.0),
        (at("09:00"), None, 10.0, 10, 1, 1, 100.0),
        (at("09:00"), "B", 0.0, 0, 1, 1, 100.0),
    ]


def test_on_time_pct_is_rounded_half_up(spark):
    delays = {f"s{i}": 0 if i < 23 else 999 for i in range(4000)}
    staged_df = STG_TRANSIT.build(
        raw(spark, ("09:00", trips(trip("t", "A", "08:00", **delays))))
    )
    assert warehouse.fact_transit_performance(staged_df).first().on_time_pct == 0.58


def test_route_and_stop_dimensions(transit):
    assert collect_tuples(warehouse.dim_route(transit)) == [
        ("A", at("08:10"), at("08:40")),
        ("B", at("09:00"), at("09:00")),
    ]
    assert collect_tuples(warehouse.dim_stop(transit)) == [
        ("s1", "A", at("08:10"), at("09:00")),
        ("s2", "A", at("08:10"), at("09:00")),
        ("s3", "A", at("08:10"), at("08:10")),
        ("s4", "A", at("08:40"), at("08:40")),
        ("s5", None, at("09:00"), at("09:00")),
    ]


def test_neighborhood_dimension_and_incident_fact(incidents):
    assert incidents.count() == 5
    assert collect_tuples(warehouse.dim_neighborhood(incidents)) == [
        ("North", 37.625, -122.375, 3),
        ("South", None, None, 1),
    ]
    assert collect_tuples(warehouse.fact_incident_trends(incidents)) == [
        (date(2024, 3, 4), "North", "Graffiti", 3, None, 0, 2),
        (date(2024, 3, 5), "South", None, 1, None, 1, 0),
    ]


def test_date_dimension(spark):
    dim_date_df = warehouse.dim_date(spark)
    totals_df = dim_date_df.agg(
        F.count("*"),
        F.count_if("is_weekend"),
        F.count_if("is_rush_hour"),
        F.max("date_hour"),
    )
    assert collect_tuples(totals_df) == [(26_304, 7_488, 7_672, at("2026-12-31 23:00"))]
    assert collect_tuples(dim_date_df.filter("date_hour = '2024-01-07 19:00'")) == [
        (at("2024-01-07 19:00"), date(2024, 1, 7), 19, "Sunday", 7, True, 1, 2024, True)
    ]


def test_date_dimension_in_local_time_zone(spark):
    hour_df = warehouse.dim_date(spark, zone="America/Los_Angeles").filter(
        "date_hour = '2024-01-08 01:00'"
    )
    assert collect_tuples(hour_df, "date", "hour", "is_weekend", "is_rush_hour") == [
        (date(2024, 1, 7), 17, True, True)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("model", "payload", "value"),
    [
        (STG_WEATHER, forecast(["2024-03-04T00:00"], temperature_2m=["warm"]), "warm"),
        (STG_WEATHER, forecast([None], relative_humidity_2m=[True]), "true"),
        (STG_WEATHER, forecast(["2024-03-04T00:00"], precipitation=["NaN"]), "NaN"),
        (STG_WEATHER, forecast(["2024-02-30T00:00"]), "2024-02-30T00:00"),
        (STG_TRANSIT, trips(trip("t", "A", "soon", s=1)), "soon"),
        (STG_TRANSIT, trips(trip(None, "A", 1.5)), "1.5"),
        (
            STG_INCIDENTS,
            [request("i", requested_datetime="2024-03-04T10:00:00Z")],
            "2024-03-04T10:00:00Z",
        ),
        (STG_INCIDENTS, [request(None, requested_datetime="[]")], r"\[\]"),
    ],
)
def test_staging_raises_on_unparseable_timestamp_or_measure(
    spark, model, payload, value, ansi
):
    with setting(spark, "spark.sql.ansi.enabled", ansi), pytest.raises(
        PySparkException, match=f"Unreadable .*{value}"
    ):
        model.build(raw(spark, ("09:00", payload))).count()


@MODELS
def test_staging_is_unaffected_by_duplicate_or_reordered_snapshots(
    spark, messy_dir, model
):
    snapshots = read_raw(spark, messy_dir, model.feed)
    assert_same_rows(
        model.build(snapshots.union(snapshots).repartition(7)), model.build(snapshots)
    )


@MODELS
def test_staging_view_reflects_later_appends(spark, lake, messy_dir, model):
    assert model.publish(lake).count() == 0
    lake.append(model.feed, read_raw(spark, messy_dir, model.feed))
    assert_same_rows(lake.read("staging", model.name), model.load(spark, messy_dir))


def test_staging_is_independent_of_initial_session_time_zone(spark):
    snapshots = raw(spark, ("09:00", [request("i")]))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert collect_tuples(STG_INCIDENTS.build(snapshots), "requested_datetime") == [
        (at("10:00"),)
    ]


def test_staging_does_not_unpersist_cached_input(spark):
    snapshots = raw(spark, ("09:00", [request("i")])).persist()
    STG_INCIDENTS.build(snapshots)
    assert snapshots.storageLevel.useMemory
    snapshots.unpersist()
