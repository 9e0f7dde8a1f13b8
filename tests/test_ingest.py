"""Tests for raw layer ingestion. The malformed response bodies and archive lines are synthetic."""

import json
from codecs import BOM_UTF8
from datetime import UTC, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from civicmart.feeds import FEEDS, INCIDENTS, RECORD_CAP, TRANSIT, WEATHER
from civicmart.ingest import archive, batches, jobs, landing, provider
from civicmart.sources.inputs import read_all_raw, read_table
from civicmart.sources.lake import open_lake
from civicmart.sources.response_files import response_file_path
from tests.compare import assert_same_rows, expected
from tests.samples import at, frame, raw, response, collect_tuples

AS_OF = at("2024-03-05 02:00:00.750").replace(tzinfo=UTC)


def responses(spark, *rows):
    return frame(spark, "feed_responses", rows)


def test_lands_valid_responses_and_quarantines_invalid_ones(spark, lake, caplog):
    bodies = [
        b"{}",
        BOM_UTF8 + b"{}",
        BOM_UTF8 * 2 + b"{}",
        b'{"a":',
        b'"\xed\xa0\x80"',
        b"",
        None,
    ]
    rows = [
        response(response_id, "transit", body)
        for response_id, body in enumerate(bodies)
    ]
    rows += [
        response(7, "transit", b"{}", 206),
        response(8, "transit", "😀".encode() * 600, None),
    ]
    landing.land_responses(lake, responses(spark, *rows, response(9, "other", b"{}")))

    assert (
        collect_tuples(lake.read("raw", "transit"))
        == [(at("09:00"), TRANSIT.source, "{}")] * 2
    )
    assert collect_tuples(
        lake.quarantine.read(), "response_id", "reason", "excerpt"
    ) == [
        (2, "bad_json", "\ufeff{}"),
        (3, "bad_json", '{"a":'),
        (4, "bad_encoding", None),
        (5, "bad_json", ""),
        (6, "bad_json", None),
        (7, "bad_status", "{}"),
        (8, "bad_status", "😀" * 500),
    ]
    assert "7 responses did not land" in caplog.text


def test_strict_landing_raises_with_status_and_excerpt_and_writes_nothing(spark, lake):
    responses_df = responses(
        spark, response(1, "weather", b"{}"), response(2, "weather", b"slow down", 429)
    )
    with pytest.raises(landing.RejectedResponseError, match="status 429: slow down"):
        landing.land_responses(lake, responses_df, strict=True)
    assert lake.read("raw", "weather").isEmpty()


def test_warns_of_truncation_only_when_record_count_equals_cap(spark, lake, caplog):
    sizes = (0, RECORD_CAP - 1, RECORD_CAP, RECORD_CAP + 1)
    rows = [
        response(size, "incidents", b"[" + b",".join([b"0"] * size) + b"]")
        for size in sizes
    ]
    landing.land_responses(lake, responses(spark, *rows))
    assert lake.read("raw", "incidents").count() == 4
    assert caplog.text.count("may be cut off") == 1


def test_file_ingestion_matches_fetch_log_ingestion(spark, messy_dir, tmp_path):
    assert jobs.ingest_response_files(spark, str(tmp_path)).isEmpty()
    for path, body in (
        read_table(spark, messy_dir, "feed_responses")
        .select(response_file_path(), "body")
        .collect()
    ):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(body or b"")
    (tmp_path / "feed=weather" / "notes.txt").write_text("{}")
    assert_same_rows(
        jobs.ingest_response_files(spark, str(tmp_path)),
        expected("landed_responses", messy_dir),
    )


def test_empty_and_misnamed_files_are_quarantined(spark, root, tmp_path):
    files = {"feed=weather/1_0_200.body": b"{}", "feed=weather/2_0_none.body": b""}
    files |= {"feed=weather/notes": b"", "3_0_200.body": b"1"}
    input_dir = tmp_path / "polled 100%"
    (input_dir / "feed=weather").mkdir(parents=True)
    for name, body in files.items():
        (input_dir / name).write_bytes(body)
    assert collect_tuples(
        jobs.ingest_response_files(spark, str(input_dir), root), "response_id"
    ) == [(1,)]
    assert collect_tuples(
        open_lake(spark, root).quarantine.read(), "response_id", "reason", "excerpt"
    ) == [
        (None, "bad_name", f"file:{input_dir}/feed=weather/notes"),
        (2, "bad_status", None),
        (3, "bad_name", f"file:{input_dir}/3_0_200.body"),
    ]


def test_pull_recent_takes_rows_in_id_order_up_to_cap(spark, lake, caplog):
    times_by_id = {
        5: "2024-03-09",
        4: "02:00:00.123999",
        3: "02:00:00",
        2: "01:59:59.999",
    }
    rows = [
        {"row_id": n, "requested_datetime": at(time), "status_notes": 'a "b"\n'}
        for n, time in times_by_id.items()
    ]
    provider.pull_recent(
        lake, frame(spark, "provider_requests", [*rows, {"row_id": 1}]), AS_OF, cap=2
    )

    ((ingested_at, source, payload),) = collect_tuples(lake.read("raw", "incidents"))
    assert (ingested_at, source) == (AS_OF.replace(tzinfo=None), INCIDENTS.source)
    assert json.loads(payload) == [
        {"requested_datetime": "2024-03-04T02:00:00.000", "status_notes": 'a "b"\n'},
        {"requested_datetime": "2024-03-04T02:00:00.123", "status_notes": 'a "b"\n'},
    ]
    assert "exactly 2 records" in caplog.text


def test_pull_recent_stores_empty_array_when_lookback_window_is_empty(spark, lake):
    requests = frame(
        spark, "provider_requests", [{"row_id": 1, "requested_datetime": at("09:00")}]
    )
    assert collect_tuples(
        provider.pull_recent(lake, requests, AS_OF, lookback=timedelta(hours=1)),
        "raw_data",
    ) == [("[]",)]


def test_backfill_paginates_all_rows_and_is_idempotent(spark, lake):
    row_ids = [-(2**63), -5, *range(65_530, 65_545), 2**40, 2**63 - 1]
    requests = frame(
        spark,
        "provider_requests",
        [{"row_id": n, "address": str(n)} for n in reversed(row_ids)],
    )
    for _ in range(2):
        provider.backfill(lake, requests, AS_OF, page_size=4)

    pages = collect_tuples(lake.read("raw", "incidents"), "ingested_at", "raw_data")
    assert [ingested_at - pages[0][0] for ingested_at, _ in pages] == [
        timedelta(seconds=n) for n in range(5)
    ]
    assert [
        [int(record["address"]) for record in json.loads(page)] for _, page in pages
    ] == [row_ids[offset : offset + 4] for offset in range(0, len(row_ids), 4)]


def test_invalid_row_rejects_entire_batch_for_its_feed(spark, lake):
    valid_row = (at("09:00"), "test", "not even JSON")
    invalid_row = (None, "test", "{}")
    batch_rows = [(1, "weather", *valid_row)] * 2 + [
        (2, "weather", *valid_row),
        (2, "weather", *invalid_row),
        (2, "transit", *valid_row),
    ]
    report = batches.append_batches(
        lake, frame(spark, "append_batches", [*batch_rows, (3, "Weather", *valid_row)])
    )
    assert collect_tuples(report) == [
        (1, "weather", 2, 0, 2),
        (2, "transit", 1, 0, 1),
        (2, "weather", 2, 1, 0),
        (3, "Weather", 1, 1, 0),
    ]
    assert [collect_tuples(lake.read("raw", feed.name)) for feed in FEEDS] == [
        [valid_row, valid_row],
        [valid_row],
        [],
    ]


def test_archive_round_trip_is_lossless(spark, lake, messy_dir, tmp_path):
    raw_by_feed = read_all_raw(spark, messy_dir)
    edge_cases_df = raw(
        spark,
        ("1969-12-31 23:59:59.999999", "\r\n\x00\u2028\ufeff"),
        ("09:00", "x" * 25_000_000),
    )
    raw_by_feed[WEATHER] = raw_by_feed[WEATHER].union(edge_cases_df)
    archive.write_archive(raw_by_feed, str(tmp_path / "archive"), compression="gzip")
    archive.restore_archive(lake, str(tmp_path / "archive"))

    assert (tmp_path / "archive" / "feed=weather" / "ingest_date=1969-12-31").is_dir()
    for feed in FEEDS:
        assert_same_rows(lake.read("raw", feed.name), raw_by_feed[feed])


def test_archive_and_restore_is_idempotent(spark, messy_dir, root, tmp_path):
    for _ in range(2):
        restored_df = jobs.archive_and_restore_raw(
            spark, messy_dir, root, archive_dir=str(tmp_path / "archive")
        )
        assert_same_rows(restored_df, expected("archive_and_restore_raw", messy_dir))
    assert (tmp_path / "archive" / "feed=transit").is_dir()


@pytest.mark.parametrize(
    "line",
    ['{"source": "test", "raw_data": "{}"}', '{"ingested_at": "2024-03-04T09:00:00'],
)
def test_restore_rejects_incomplete_archive_line(lake, tmp_path, line):
    partition_dir = tmp_path / "feed=weather" / "ingest_date=2024-03-04"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.json").write_text(line)
    with pytest.raises((PySparkException, Py4JJavaError)):
        archive.restore_archive(lake, str(tmp_path))
    assert lake.read("raw", "weather").isEmpty()
