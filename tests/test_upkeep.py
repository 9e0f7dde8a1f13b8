"""Tests for lake maintenance: published table checks, recovery and compaction. The corrupt data is synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from civicmart.analytics.jobs import top_services_per_neighborhood
from civicmart.drift.self_repair import repair_drift
from civicmart.feeds import INCIDENTS, TRANSIT, WEATHER
from civicmart.plans.build import rebuild
from civicmart.plans.jobs import compact_raw_logs, recover_blocked_feeds
from civicmart.quality import jobs as quality
from civicmart.quality.published import find_mismatched_keys
from civicmart.sources.folders import Folder
from civicmart.sources.inputs import read_raw
from civicmart.sources.lake import LAYERS, open_lake, reopen_lake
from tests.messy import DOCUMENTED_FIELDS
from tests.samples import at, forecast, frame, raw, request, trip, trips, collect_tuples

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def reset_catalog(spark):
    """Drop the lake's catalog entries but keep its files, simulating a new session without a metastore."""
    for layer in LAYERS:
        for table in (
            spark.sql(f"SHOW TABLES IN {layer}").filter("NOT isTemporary").collect()
        ):
            spark.sql(
                f"DROP {'VIEW' if layer == 'staging' else 'TABLE'} {layer}.{table.tableName}"
            )


def test_checks_detect_duplicates_and_staleness_in_published_tables(spark, lake):
    lake.append(TRANSIT, raw(spark, ("09:00", trips(trip("t", "A", "08:00", s=0)))))
    with pytest.raises(AnalysisException, match="dim_date"):
        quality.check_published_warehouse(spark, lake.root.uri)
    routes = rebuild(lake).models["dim_route"]
    lake.publish_table("dim_route", routes.union(routes))
    lake.append(INCIDENTS, raw(spark, ("09:00", [request("i")])))

    checks = quality.check_published_warehouse(spark, lake.root.uri).collect()
    assert len(checks) == 34
    assert sorted(check[:5] for check in checks if not check.passed) == [
        ("dim_neighborhood", "*", "current", 0, 1),
        ("dim_route", "*", "current", 2, 1),
        ("dim_route", "route_id", "unique", 2, 1),
        ("fact_incident_trends", "*", "current", 0, 1),
    ]
    report = quality.quality_report(spark, f"{lake.root.uri}/raw", lake.root.uri)
    assert collect_tuples(report.filter("NOT passed"), "model", "rule") == [
        ("dim_route", "unique")
    ]


def test_mismatch_check_tolerates_only_floating_point_rounding(spark):
    expected_rows = [
        (None, 0.3),
        ("close", 1e9),
        ("far", 1.0),
        ("lost", 1.0),
        ("missing", 0.0),
        ("null", None),
    ]
    actual_rows = [
        (None, 0.1 + 0.2),
        ("close", 1e9 + 0.5),
        ("far", 1 + 1e-8),
        ("lost", None),
        ("null", None),
        ("surplus", 0.0),
    ]
    dfs = (
        frame(spark, "key string, value double", rows)
        for rows in (actual_rows, expected_rows)
    )
    assert collect_tuples(find_mismatched_keys(*dfs, ["key"])) == [
        ("far",),
        ("lost",),
        ("missing",),
        ("surplus",),
    ]


def test_recovery_quarantines_entire_snapshots_and_preserves_drift_repair(spark, root):
    lake = open_lake(spark, root)
    drifted_row = {"service_request_id": "b", "service_name": "Trees", "area": "North"}
    lake.append(
        INCIDENTS,
        raw(
            spark,
            ("09:00", [request("a")]),
            ("10:00", [drifted_row]),
            ("11:00", "[not JSON"),
        ),
    )
    repair_drift(lake, frame(spark, "expected_fields", DOCUMENTED_FIELDS), [INCIDENTS])
    bad_snapshot = (
        "2024-03-05",
        [
            request("a", service_name="Potholes"),
            request(None, requested_datetime="soon"),
        ],
    )
    lake.append(INCIDENTS, raw(spark, bad_snapshot, bad_snapshot))
    lake.append(
        WEATHER,
        raw(spark, ("09:00", forecast(["2024-03-04T10:00"], precipitation=["wet"]))),
    )

    expected_rows = [
        ("incidents", MONDAY, 3, 0, 2),
        ("incidents", TUESDAY, 2, 2, 0),
        ("weather", MONDAY, 1, 1, 0),
    ]
    for _ in range(2):
        assert (
            collect_tuples(recover_blocked_feeds(spark, f"{root}/raw", root))
            == expected_rows
        )
        reset_catalog(spark)
    services = top_services_per_neighborhood(spark, f"{root}/raw", root)
    assert collect_tuples(services, "neighborhood", "service_name") == [
        ("North", "Graffiti"),
        ("North", "Trees"),
    ]
    assert collect_tuples(
        spark.table("warehouse.quarantined_snapshots").distinct(), "reason"
    ) == [
        ("Unreadable [].requested_datetime: soon",),
        ("Unreadable hourly.precipitation[]: wet",),
    ]


def test_date_range_read_prunes_partitions(spark, lake, capsys):
    timestamps = ("2024-02-29 23:59", "2024-03-04 23:59", "2024-03-05 00:00")
    lake.append(
        TRANSIT,
        raw(spark, *((ts, trips(trip("t", "A", ts, s=0))) for ts in timestamps)),
    )
    rebuild(lake, [TRANSIT], calendar=False)
    for relation, partition_column in (
        (("raw", "transit"), "ingest_date"),
        (("warehouse", "fact_transit_performance"), "stored_month"),
    ):
        df = lake.between(*relation, date(2024, 3, 2), MONDAY)
        assert (df.columns, [row[0].date() for row in df.collect()]) == (
            lake.read(*relation).columns,
            [MONDAY],
        )
        df.explain()
        assert (
            f"PartitionFilters: [isnotnull({partition_column}"
            in capsys.readouterr().out
        )


def test_compaction_rewrites_files_and_preserves_rows(spark, root, monkeypatch):
    lake = open_lake(spark, root)
    snapshots = [("09:00", "x" * 100)] * 4
    for load_id in "abcde":
        lake.append(WEATHER, raw(spark, *snapshots).coalesce(1), f"{{{load_id}, *}}")
    lake.append(WEATHER, raw(spark, ("2024-03-05", "alone")))
    before = collect_tuples(spark.table("raw.weather"))

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "add_note")
        lake.compact(WEATHER, 700)
    assert collect_tuples(reopen_lake(spark, root).read("raw", "weather")) == before

    assert collect_tuples(compact_raw_logs(spark, root, 700)) == [
        ("weather", MONDAY, 20, 2000, 3, True),
        ("weather", TUESDAY, 1, 5, 1, False),
    ]
    assert (
        collect_tuples(spark.table("raw.weather")),
        len(spark.table("raw.weather").inputFiles()),
    ) == (before, 4)
    assert lake.compact(WEATHER, 700) == []

    for folder in lake.raw_log(WEATHER).unused_folders():
        shutil.rmtree(Path(folder.removeprefix("file:")))
    assert lake.append(WEATHER, raw(spark, *snapshots), "{a, *}").isEmpty()
    lake.append(WEATHER, raw(spark, ("2024-03-05 01:00", "late")))
    after = [*before, (at("2024-03-05 01:00"), "test", "late")]
    assert (
        collect_tuples(spark.table("raw.weather"))
        == collect_tuples(read_raw(spark, f"{root}/raw", WEATHER))
        == after
    )
    assert lake.compact(WEATHER, 700) == ["2024-03-05"]

    reset_catalog(spark)
    assert collect_tuples(reopen_lake(spark, root).read("raw", "weather")) == after
    assert (
        collect_tuples(lake.between("raw", "weather", TUESDAY, TUESDAY)) == after[-2:]
    )
