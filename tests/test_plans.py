"""End-to-end tests for full builds, incremental loads and ad hoc SQL over the layers."""

import shutil

import pytest
from pyspark.errors import ParseException

from civicmart.feeds import FEEDS, INCIDENTS, TRANSIT
from civicmart.models.staging import STG_INCIDENTS, STG_TRANSIT
from civicmart.plans import adhoc, jobs
from civicmart.plans.build import BuildError, rebuild, rebuild_and_compare
from civicmart.plans.incremental import LiveTables
from civicmart.sources.inputs import raw_name
from civicmart.sources.lake import open_lake
from tests.compare import assert_same_rows, expected
from tests.samples import (
    add_file,
    at,
    raw,
    request,
    response,
    snapshot,
    trip,
    trips,
    collect_tuples,
)


@pytest.fixture(scope="module")
def landed_dir(messy_dir, tmp_path_factory):
    """Return a copy of the messy dataset with the fetch log's landed responses appended to the raw tables."""
    data_dir = shutil.copytree(messy_dir, tmp_path_factory.mktemp("landed") / "tables")
    landed = expected("landed_responses", messy_dir).to_pylist()
    for feed in FEEDS:
        add_file(
            data_dir,
            raw_name(feed),
            [row for row in landed if row["feed"] == feed.name],
        )
    return str(data_dir)


def test_setup_loads_history_once_and_skips_its_own_raw_layer(spark, lake, root):
    lake.append(TRANSIT, raw(spark, ("09:00", trips())))
    open_lake(spark, root).append(TRANSIT, raw(spark, ("10:00", trips())))
    for data_dir in (f"{root}/raw", f"{lake.root.uri}/raw", f"{lake.root.uri}/raw"):
        jobs.setup_layers(spark, data_dir, root)
    assert collect_tuples(spark.table("raw.transit"), "ingested_at") == [
        (at("09:00"),),
        (at("10:00"),),
    ]


def test_setup_appends_only_new_history_rows(spark, root, tmp_path):
    first = snapshot("09:00", {})
    microsecond_later = snapshot("09:00:00.000001", {})
    for new_rows in ([first, first], [first, first, microsecond_later]):
        for feed in FEEDS:
            add_file(tmp_path, raw_name(feed), new_rows if feed == TRANSIT else [])
        jobs.setup_layers(spark, str(tmp_path), root)
    assert collect_tuples(spark.table("raw.transit")) == [first] * 4 + [
        microsecond_later
    ]


def test_trial_setup_uses_unprefixed_names_or_logs_fallback(
    spark, messy_dir, landed_dir, root, caplog
):
    for _ in range(2):
        assert_same_rows(
            jobs.setup_layers(spark, messy_dir), expected("setup_layers", messy_dir)
        )
    assert "named trial_" not in caplog.text
    assert_same_rows(
        jobs.setup_layers(spark, landed_dir), expected("setup_layers", landed_dir)
    )
    assert "named trial_" in caplog.text


def test_pipeline_lands_builds_validates_and_supports_reruns(
    spark, messy_dir, landed_dir, root, tmp_path
):
    report = expected("quality_report", landed_dir).to_pylist()
    raw_tables = expected("setup_layers", landed_dir).to_pylist()
    expected_stats = {
        f"raw_{table['feed']}": ("raw", table["row_count"], 0, 0)
        for table in raw_tables
    }
    for model in expected("build_warehouse", landed_dir).to_pylist():
        failures = [
            row["failures"]
            for row in report
            if row["model"] == model["model"] and not row["passed"]
        ]
        expected_stats[model["model"]] = (
            model["layer"],
            model["row_count"],
            len(failures),
            sum(failures),
        )

    data_dir = str(shutil.copytree(messy_dir, tmp_path / "tables"))
    assert {
        row[0]: row[1:]
        for row in collect_tuples(jobs.responses_to_warehouse(spark, data_dir, root))
    } == expected_stats

    add_file(data_dir, "feed_responses", [response(999, "weather", b"{}")])
    expected_stats["raw_weather"] = ("raw", expected_stats["raw_weather"][1] + 1, 0, 0)
    assert {
        row[0]: row[1:]
        for row in collect_tuples(jobs.responses_to_warehouse(spark, data_dir, root))
    } == expected_stats
    assert {
        table.tableType
        for table in spark.catalog.listTables("staging")
        if not table.isTemporary
    } == {"VIEW"}
    for model in (
        "dim_route",
        "dim_stop",
        "dim_neighborhood",
        "fact_transit_performance",
        "fact_incident_trends",
    ):
        assert_same_rows(spark.table(f"warehouse.{model}"), expected(model, landed_dir))


def test_failed_feed_keeps_its_tables_while_other_feed_is_rebuilt(spark, lake, caplog):
    feeds = [TRANSIT, INCIDENTS]
    lake.append(
        TRANSIT, raw(spark, ("09:00", trips(trip("t", "A", "08:00", s1=0, s2=0))))
    )
    assert {row.rows_before for row in rebuild_and_compare(lake, feeds).collect()} == {
        None
    }

    lake.append(
        TRANSIT,
        raw(
            spark,
            (
                "10:00",
                trips(trip("u", "B", "09:00", s3=0), trip("v", "B", "soon", s4=0)),
            ),
        ),
    )
    lake.append(INCIDENTS, raw(spark, ("10:00", [request("i")])))
    assert collect_tuples(rebuild_and_compare(lake, feeds)) == [
        ("dim_neighborhood", "rebuilt", 0, 1),
        ("dim_route", "kept", 1, 1),
        ("dim_stop", "kept", 2, 2),
        ("fact_incident_trends", "rebuilt", 0, 1),
        ("fact_transit_performance", "kept", 1, 1),
    ]
    assert "Timestamp: soon" in caplog.text
    with pytest.raises(BuildError, match="dim_route: .*soon"):
        rebuild(lake, [TRANSIT], calendar=False).require_success()


def test_adhoc_sql_reads_new_snapshots_in_staging_before_rebuild(spark, lake):
    query = "SELECT (SELECT count(*) FROM stg_incidents), (SELECT count(*) FROM dim_neighborhood)"
    assert collect_tuples(adhoc.answer(lake, query)) == [(0, 0)]
    lake.append(INCIDENTS, raw(spark, ("10:00", [request("i")])))
    assert collect_tuples(adhoc.answer(lake, query)) == [(1, 0)]


def test_adhoc_sql_resolves_table_names_in_every_layer(spark, messy_dir):
    query = """
        WITH days AS (SELECT DISTINCT date FROM dim_date)
        SELECT (SELECT count(*) FROM raw_incidents), (SELECT count(*) FROM STG_WEATHER), (SELECT count(*) FROM days);
    """
    result = jobs.adhoc_sql_over_layers(spark, messy_dir, query=query)
    assert collect_tuples(result) == [
        (130, expected("stg_weather", messy_dir).num_rows, 1096)
    ]


def test_adhoc_sql_preserves_order_by(spark, messy_dir):
    query = "SELECT ingested_at FROM raw_transit ORDER BY ingested_at DESC"
    timestamps = [
        row.ingested_at
        for row in jobs.adhoc_sql_over_layers(spark, messy_dir, query=query).collect()
    ]
    assert timestamps == sorted(timestamps, reverse=True)


def test_adhoc_sql_is_read_only(lake):
    for statement in ("DROP TABLE {}", "INSERT INTO {} SELECT * FROM raw_weather"):
        with pytest.raises(ParseException):
            adhoc.answer(lake, statement.format(lake.name("raw", "weather")))


def test_incremental_merge_matches_full_staging(spark, messy_dir, landed_dir, tmp_path):
    merged = jobs.merge_new_incidents(spark, messy_dir, str(tmp_path))
    after = expected("stg_incidents", landed_dir)
    assert_same_rows(merged.drop("change_kind"), after)

    before = {
        row["service_request_id"]: row
        for row in expected("stg_incidents", messy_dir).to_pylist()
    }
    kinds = dict(collect_tuples(merged, "service_request_id", "change_kind"))
    for row in after.to_pylist():
        old = before.get(row["service_request_id"])
        assert kinds[row["service_request_id"]] == (
            "inserted" if old is None else "kept" if old == row else "updated"
        )
    assert set(kinds.values()) == {"inserted", "kept", "updated"}

    rerun_df = jobs.merge_new_incidents(spark, messy_dir, str(tmp_path))
    assert_same_rows(rerun_df.filter("change_kind = 'kept'").drop("change_kind"), after)


def test_incremental_refresh_matches_full_rebuild(
    spark, messy_dir, landed_dir, tmp_path
):
    for previous_dir in (messy_dir, landed_dir):
        refreshed = jobs.refresh_transit_facts(
            spark, messy_dir, str(tmp_path)
        ).toArrow()
        assert_same_rows(
            refreshed.drop("previous_update_count"),
            expected("fact_transit_performance", landed_dir),
        )
        previous_rows = expected("fact_transit_performance", previous_dir).to_pylist()
        previous_counts = {
            (row["date_hour"], row["route_id"]): row["stop_update_count"]
            for row in previous_rows
        }
        for row in refreshed.to_pylist():
            assert row["previous_update_count"] == previous_counts.get(
                (row["date_hour"], row["route_id"])
            )


def test_correction_rewrites_only_its_date_partition_and_can_empty_it(spark):
    live = LiveTables(spark)
    history = trips(
        trip("t", "A", "2024-03-03 08:00", s=5),
        trip("t", "A", "08:00", s=900),
        trip("t", "A", None, s=1),
    )
    live.stage(STG_TRANSIT, raw(spark, ("09:00", history)))
    live.refresh_transit_fact()
    old_files = [
        table.read({"2024-03-03"}).inputFiles()
        for table in (live.staging(STG_TRANSIT), live.transit_fact)
    ]

    corrections = trips(trip("t", "B", "08:00", s=7), trip("t", "A", None, s=None))
    live.stage(STG_TRANSIT, raw(spark, ("10:00", corrections)))
    live.refresh_transit_fact()
    assert collect_tuples(
        live.transit_fact.read(), "date_hour", "route_id", "max_delay_seconds"
    ) == [
        (at("2024-03-03 08:00"), "A", 5),
        (at("08:00"), "B", 7),
    ]
    assert live.staging(STG_TRANSIT).read({"2024-03-03"}).inputFiles() == old_files[0]
    assert live.transit_fact.read({"2024-03-03"}).inputFiles() == old_files[1]


def test_staging_retry_leaves_no_stale_fact_row_when_request_date_changes(spark):
    live = LiveTables(spark)
    live.stage(STG_INCIDENTS, raw(spark, ("09:00", [request("i")])))
    live.refresh_incident_fact()
    backdated_df = raw(
        spark,
        ("10:00", [request("i", "Closed", requested_datetime="2024-02-01T00:00:00")]),
    )
    for _ in range(2):
        live.stage(STG_INCIDENTS, backdated_df)
    live.refresh_incident_fact()
    assert collect_tuples(
        live.incident_fact.read(), "date", "open_count", "closed_count"
    ) == [(at("2024-02-01").date(), 0, 1)]
