"""Whatever the order of arrival, the batches and the stops, a stream ends with the batch result."""

import random
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from civicmart.feeds import TRANSIT
from civicmart.plans.incremental import LiveTables
from civicmart.sources.inputs import stream_table
from civicmart.sources.lake import Lake
from civicmart.sources.stored import KeyedTable
from civicmart.streaming import jobs
from civicmart.streaming.landing import start_landing
from civicmart.streaming.trip_runs import update_trip_runs
from tests.compare import assert_same_rows, expected
from tests.samples import (
    add_file,
    at,
    raw,
    response,
    read_rows,
    trip,
    trips,
    collect_tuples,
)

INPUTS = {
    jobs.stream_land_responses: ["feed_responses"],
    jobs.stream_feed_health: ["feed_responses"],
    jobs.stream_stg_weather: ["raw_weather"],
    jobs.stream_stg_transit: ["raw_transit"],
    jobs.stream_stg_incidents: ["raw_incidents"],
    jobs.stream_fact_transit_performance: ["raw_transit"],
    jobs.stream_fact_incident_trends: ["raw_incidents"],
    jobs.stream_dim_stop: ["raw_transit"],
    jobs.stream_trip_runs: ["raw_transit"],
    jobs.stream_route_weather: ["raw_transit", "raw_weather"],
}


@pytest.mark.parametrize("job", INPUTS, ids=lambda job: job.__name__)
def test_rows_in_any_order_over_several_runs(spark, messy_dir, root, tmp_path, job):
    """The last table gets a third delivery of its own, so one side also changes without the other."""
    data_dir = str(tmp_path / "tables")
    deliveries = [[], [], []]
    for table in INPUTS[job]:
        rows = read_rows(messy_dir, table)
        random.Random(0).shuffle(rows)
        parts = 3 if table == INPUTS[job][-1] else 2
        for part in range(parts):
            deliveries[part].append((table, rows[part::parts]))
    for delivery in deliveries:
        for table, rows in delivery:
            add_file(data_dir, table, rows)
        result = job(spark, data_dir, root)
    assert_same_rows(result, expected(job.__name__, messy_dir))


def test_one_stream_keeps_every_dimension_equal_to_its_model(
    spark, messy_dir, root, tmp_path
):
    data_dir = str(tmp_path / "tables")
    for half in (1, 0):
        for table in ("raw_weather", "raw_transit", "raw_incidents"):
            add_file(data_dir, table, read_rows(messy_dir, table)[half::2])
        jobs.stream_live_tables(spark, data_dir, root)
    for name in ("dim_route", "dim_stop", "dim_neighborhood"):
        assert_same_rows(
            LiveTables(spark, root).dimension(name).read(), expected(name, messy_dir)
        )


@pytest.mark.parametrize(
    "job",
    [jobs.stream_land_responses, jobs.stream_route_weather, jobs.stream_live_tables],
    ids=lambda job: job.__name__,
)
def test_each_micro_batch_is_read_once(spark, messy_dir, monkeypatch, job):
    wait = StreamingQuery.awaitTermination
    rows_read = []

    def wait_and_count(stream):
        wait(stream)
        rows_read.extend(batch.numInputRows for batch in stream.recentProgress)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", wait_and_count)
    job(spark, messy_dir)
    tables = INPUTS.get(job, ["raw_weather", "raw_transit", "raw_incidents"])
    assert sum(rows_read) == sum(len(read_rows(messy_dir, table)) for table in tables)


def test_a_stop_in_the_middle_of_landing_repeats_nothing(
    spark, messy_dir, root, monkeypatch
):
    adopt = Lake.adopt

    def adopt_all_but_transit(lake, feed, *arguments):
        if feed == TRANSIT:
            raise OSError("made to fail")
        return adopt(lake, feed, *arguments)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(Lake, "adopt", adopt_all_but_transit)
        jobs.stream_land_responses(spark, messy_dir, root)
    assert not spark.table("raw.weather").isEmpty()
    assert_same_rows(
        jobs.stream_land_responses(spark, messy_dir, root),
        expected("stream_land_responses", messy_dir),
    )


@pytest.mark.parametrize(
    "job",
    [jobs.stream_feed_health, jobs.stream_fact_incident_trends, jobs.stream_trip_runs],
    ids=lambda job: job.__name__,
)
def test_a_stop_right_after_a_write_loses_and_repeats_nothing(
    spark, messy_dir, root, tmp_path, monkeypatch, job
):
    (table,), data_dir = INPUTS[job], str(tmp_path / "tables")
    rows = read_rows(messy_dir, table)
    upsert = KeyedTable.upsert

    def write_then_stop(*arguments, **options):
        upsert(*arguments, **options)
        raise OSError("made to fail")

    add_file(data_dir, table, rows[::2])
    job(spark, data_dir, root)
    add_file(data_dir, table, rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(KeyedTable, "upsert", write_then_stop)
        job(spark, data_dir, root)
    assert_same_rows(job(spark, data_dir, root), expected(job.__name__, messy_dir))


def test_staging_can_follow_what_landing_appends(spark, messy_dir, root, tmp_path):
    data_dir = str(shutil.copytree(messy_dir, tmp_path / "tables"))
    jobs.stream_land_responses(spark, data_dir, root)
    before = jobs.stream_stg_incidents(spark, f"{root}/raw", root).count()
    add_file(
        data_dir,
        "feed_responses",
        [response(999, "incidents", b'[{"service_request_id": "new"}]')],
    )
    jobs.stream_land_responses(spark, data_dir, root)
    assert (
        jobs.stream_stg_incidents(spark, f"{root}/raw", root).count() == before + 1 > 1
    )


def test_a_running_stream_picks_up_new_files(spark, lake, tmp_path):
    add_file(tmp_path, "feed_responses", [response(1, "weather", b"1")])
    stream = start_landing(
        lake,
        stream_table(spark, str(tmp_path), "feed_responses"),
        every=timedelta(seconds=0.2),
    )
    try:
        stream.processAllAvailable()
        add_file(tmp_path, "feed_responses", [response(2, "weather", b"2")])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_tuples(lake.read("raw", "weather"), "raw_data") == [("1",), ("2",)]


def test_a_late_report_joins_two_runs_that_began_days_apart(spark):
    live = LiveTables(spark)
    reports = live.keyed("reports", "recorded_at", ["recorded_at", "trip_id"])
    runs = live.dated("runs", "first_report")
    times = [at("2024-03-01") + timedelta(minutes=30 * step) for step in range(240)]
    missing = times.pop(144)

    def deliver(trip_id, moments):
        payload = trips(*(trip(trip_id, "A", str(moment), s=0) for moment in moments))
        update_trip_runs(reports, runs, raw(spark, ("09:00", payload)))

    deliver("long", times)
    deliver("overnight", [at("2024-02-29 23:50"), at("2024-03-01 00:10")])
    assert runs.read().count() == 3
    deliver("long", [missing])
    assert collect_tuples(runs.read()) == [
        ("long", times[0], times[-1], 240),
        ("overnight", at("2024-02-29 23:50"), at("2024-03-01 00:10"), 2),
    ]
