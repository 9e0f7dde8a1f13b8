"""Tests for detecting and repairing previously unseen schema drift. All drift is synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from civicmart.drift import fields, matching, paths, restage, self_repair
from civicmart.feeds import FEEDS, INCIDENTS, TRANSIT, WEATHER
from civicmart.models.staging import STAGING_MODELS
from civicmart.models.versions import TransitKeys
from civicmart.plans.build import rebuild
from tests.compare import assert_same_rows
from tests.messy import DOCUMENTED_FIELDS
from tests.samples import forecast, frame, raw, request, trip, trips, collect_tuples


def test_field_inventory_handles_deep_nesting_and_unusual_keys(spark):
    nested_array = "[" * 40 + "true" + "]" * 40
    payload = (
        f'{{"a.b": 1, "a": {{"b": 2.5}}, "": {{"x": "1"}}, "deep": {nested_array}}}'
    )
    inventory = fields.build_field_inventory(
        {WEATHER: raw(spark, ("09:00", payload), ("09:00", "[NaN]"), ("09:00", "7"))}
    )
    assert collect_tuples(
        inventory.filter("kind != 'array'"),
        "field_path",
        "kind",
        "occurrences",
        "snapshots",
    ) == [
        ("", "object", 1, 1),
        (".x", "string", 1, 1),
        ("a", "object", 1, 1),
        ("a.b", "number", 2, 1),
        ("deep" + "[]" * 40, "boolean", 1, 1),
    ]


def test_field_inventory_raises_on_excessive_nesting(spark):
    deeply_nested_df = raw(spark, ("09:00", "[" * 100_000 + "]" * 100_000))
    with pytest.raises(
        PySparkException, match="weather snapshot of 2024-03-04 09:00.* too deeply"
    ):
        fields.build_field_inventory({WEATHER: deeply_nested_df}).collect()


def test_restage_transit_accepts_alternate_keys(spark):
    entity = trip("t", "A", "08:00", s=5)
    snapshots = raw(
        spark,
        ("09:00", {"Items": [entity]}),
        ("10:00", {"Items": [entity], "Entities": []}),
    )
    restaged_df = restage.restage_transit(snapshots, TransitKeys(entities="Items"))
    assert [(row.ingested_at.hour, row.repaired) for row in restaged_df.collect()] == [
        (9, True)
    ]


def test_restage_incidents_accepts_alternate_keys_and_preserves_types(spark):
    payload = [request(None, case="i", y="37.5"), request("j", lat="1", y="2")]
    restaged_df = restage.restage_incidents(
        raw(spark, ("09:00", payload)), {"service_request_id": "case", "latitude": "y"}
    )
    assert collect_tuples(
        restaged_df, "service_request_id", "latitude", "repaired_fields"
    ) == [("i", 37.5, 2), ("j", 1.0, 0)]


def day_of_payloads(day):
    hours = [f"2024-03-0{day}T0{hour}:00" for hour in range(3)]
    return {
        WEATHER: forecast(
            hours, temperature_2m=[10.5, 11.5, 12.5], precipitation=[0, 0, 1]
        ),
        TRANSIT: trips(trip("t1", "A", f"2024-03-0{day} 08:00", s1=30, s2=400)),
        INCIDENTS: [
            request(f"{day}a", "Open", "[North]"),
            request(f"{day}b", "Closed", "South"),
        ],
    }


def test_drift_repair_persists_across_rebuilds_until_undone(spark, lake):
    replacements_by_feed = {
        WEATHER: [{'"temperature_2m"': '"air"'}, {'"hourly"': '"build": 7, "by_hour"'}],
        TRANSIT: [
            {'"StopId"': '"halt"', '"Delay": 400': '"Delay": {"s": 400}'},
            {'"Entities": [': '"Entities": ', "}}]}}]}": "}}]}}}"},
        ],
        INCIDENTS: [
            {'"status_description"': '"it\'s ${state}"'},
            {'"service_request_id"': '"ServiceRequestID"'},
        ],
    }
    baseline_snapshots = {}
    for feed in FEEDS:
        payloads = {
            f"2024-03-0{day}": json.dumps(day_of_payloads(day)[feed])
            for day in (1, 2, 3)
        }
        baseline_snapshots[feed] = raw(spark, *payloads.items())
        for ingested_at, replacements in zip(
            list(payloads)[1:], replacements_by_feed[feed], strict=True
        ):
            for old, new in replacements.items():
                assert old in payloads[ingested_at]
                payloads[ingested_at] = payloads[ingested_at].replace(old, new)
        lake.append(feed, raw(spark, *payloads.items()))

    report = self_repair.repair_drift(
        lake, frame(spark, "expected_fields", DOCUMENTED_FIELDS)
    )
    assert collect_tuples(
        report.filter("outcome != 'repaired'"), "field_path", "outcome"
    ) == [("build", "left_alone")]
    assert {row.drift for row in report.collect()} == {
        None,
        "renamed",
        "wrapped",
        "unlisted",
    }
    assert lake.read("warehouse", "fact_transit_performance").count() == 3
    rebuild_result = rebuild(lake, calendar=False)
    for feed, model in STAGING_MODELS.items():
        assert_same_rows(
            rebuild_result.models[model.name], model.build(baseline_snapshots[feed])
        )

    self_repair.undo_repair(lake, TRANSIT)
    assert_same_rows(
        lake.read("staging", "stg_transit"),
        STAGING_MODELS[TRANSIT].build(lake.read("raw", "transit")),
    )


def test_new_field_alongside_documented_field_is_not_a_rename(spark, lake):
    lake.append(
        INCIDENTS,
        raw(
            spark,
            ("09:00", [request("a")]),
            ("10:00", [request("b", previous_status="Open")]),
        ),
    )
    report = self_repair.repair_drift(
        lake, frame(spark, "expected_fields", DOCUMENTED_FIELDS), [INCIDENTS]
    )
    assert collect_tuples(report, "field_path", "outcome") == [
        ("[].previous_status", "left_alone")
    ]


def test_fix_that_breaks_staging_is_rejected_without_blocking_other_fixes(spark, lake):
    drifted = {
        "service_request_id": "b",
        "RequestedDateTime": "last Tuesday",
        "state": "Open",
        "ServiceName": "Trees",
    }
    lake.append(INCIDENTS, raw(spark, ("09:00", [request("a")]), ("10:00", [drifted])))
    report = self_repair.repair_drift(
        lake, frame(spark, "expected_fields", DOCUMENTED_FIELDS), [INCIDENTS]
    )
    assert collect_tuples(report, "documented_path", "outcome") == [
        ("[].requested_datetime", "fix_rejected"),
        ("[].service_name", "repaired"),
        ("[].status_description", "repaired"),
    ]
    staged_df = lake.read("staging", "stg_incidents").filter("service_request_id = 'b'")
    assert collect_tuples(
        staged_df, "requested_datetime", "status", "service_name"
    ) == [(None, "Open", "Trees")]


def test_repairs_one_thousand_renamed_fields(spark, lake):
    drifted = [{"service_request_id": f"d{i}", f"[{i}]": "Open"} for i in range(1000)]
    lake.append(INCIDENTS, raw(spark, ("09:00", [request("a")]), ("10:00", drifted)))
    report = self_repair.repair_drift(
        lake, frame(spark, "expected_fields", DOCUMENTED_FIELDS), [INCIDENTS]
    )
    assert collect_tuples(report.groupBy("outcome").count()) == [("repaired", 1000)]
    assert collect_tuples(
        lake.read("staging", "stg_incidents").groupBy("status").count()
    ) == [("Open", 1001)]


def test_value_match_ties_are_resolved_by_name_or_reported_as_ambiguous(spark, lake):
    def make_snapshot(day, **measures):
        return f"2024-03-0{day}", forecast([f"2024-03-0{day}T00:00"], **measures)

    baseline = [
        make_snapshot(1, temperature_2m=[9.5], wind_speed_10m=[9.5]),
        make_snapshot(2, temperature_2m=[1], wind_speed_10m=[30]),
    ]
    drifted = [
        make_snapshot(3, temperature=[9.5]),
        make_snapshot(4, reading=[9.5]),
        make_snapshot(5, temperature_now=[30]),
    ]
    lake.append(WEATHER, raw(spark, *baseline, *drifted))
    report = self_repair.repair_drift(
        lake, frame(spark, "expected_fields", DOCUMENTED_FIELDS), [WEATHER]
    )
    assert collect_tuples(report, "field_path", "outcome") == [
        ("hourly.reading[]", "ambiguous"),
        ("hourly.temperature[]", "repaired"),
        ("hourly.temperature_now[]", "ambiguous"),
    ]
    staged_rows = collect_tuples(
        lake.read("staging", "stg_weather"),
        "recorded_at",
        "temperature_c",
        "wind_speed_kmh",
    )
    assert [row[1:] for row in staged_rows[2:]] == [
        (9.5, None),
        (None, None),
        (None, None),
    ]


def test_repairs_multiple_drift_types_in_one_path(spark, lake):
    wrapped = {"service_request_id": "b", "area": {"code": 7, "label": "North"}}
    lake.append(
        INCIDENTS,
        raw(
            spark,
            ("09:00", [request("a")]),
            ("10:00", [wrapped]),
            ("11:00", request("c")),
        ),
    )
    report = self_repair.repair_drift(
        lake, frame(spark, "expected_fields", DOCUMENTED_FIELDS), [INCIDENTS]
    )
    assert collect_tuples(
        report.filter("field_path LIKE '%area%'"), "field_path", "drift"
    ) == [
        ("[].area.code", None),
        ("[].area.label", "renamed+wrapped"),
    ]
    assert collect_tuples(
        lake.read("warehouse", "dim_neighborhood"), "neighborhood", "incident_count"
    ) == [("North", 3)]


def test_documented_key_is_not_treated_as_rename_of_another_key():
    documented = ["stop.Arrival.Time", "stop.Departure.Delay"]
    assert [
        candidate.documented_path
        for candidate in paths.find_candidates("stop.Departure.Time", documented)
    ] == documented[1:]


def test_skips_value_overlap_when_names_match(spark, monkeypatch):
    monkeypatch.delattr(matching, "_overlaps")
    snapshots = raw(
        spark,
        ("09:00", [{"status": "Open", "note": "new"}]),
        ("10:00", [{"Status": "Closed"}]),
    )
    matches_df = matching.match_unknown_fields(
        {INCIDENTS: snapshots}, {"incidents": ["[].status"]}
    )
    assert collect_tuples(matches_df, "field_path", "documented_path") == [
        ("[].Status", "[].status"),
        ("[].note", None),
    ]
