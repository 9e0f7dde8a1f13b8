"""Tests for the lake and its tables: atomic writes, idempotent loads and non-destructive setup."""

import random
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from civicmart.feeds import INCIDENTS, WEATHER
from civicmart.models.staging import STG_INCIDENTS
from civicmart.session import materialize, shared_folder, run_concurrently
from civicmart.sources.folders import Folder
from civicmart.sources.inputs import RAW_SCHEMA, read_raw
from civicmart.sources.lake import LAYERS, open_lake
from civicmart.sources.stored import UNDATED, DatedTable, KeyedTable
from tests.samples import at, frame, raw, request, collect_tuples


def inject_failure(df):
    return df.filter("raise_error('made to fail') IS NULL")


def test_setup_uses_unprefixed_names_and_preserves_existing_data(spark, root):
    open_lake(spark, root, feeds=[WEATHER]).append(WEATHER, raw(spark, ("09:00", {})))
    open_lake(spark, root)
    assert all(spark.catalog.databaseExists(layer) for layer in LAYERS)
    assert [
        spark.table(f"raw.{name}").count()
        for name in ("weather", "transit", "incidents")
    ] == [1, 0, 0]


def test_setup_rejects_catalog_names_registered_at_another_location(
    spark, root, messy_dir
):
    open_lake(spark, root)
    with pytest.raises(ValueError, match="raw lies at"):
        open_lake(spark, f"{root}-other")
    with pytest.raises(ValueError, match="raw.weather lies at"):
        open_lake(spark, root, raw_dir=messy_dir)


def test_setup_restores_missing_catalog_entries(spark, root):
    lake = open_lake(spark, root)
    lake.append(INCIDENTS, raw(spark, ("09:00", [request("i")])))
    lake.publish_table("requests", STG_INCIDENTS.publish(lake))
    for statement in (
        "DROP VIEW staging.stg_incidents",
        "DROP TABLE warehouse.requests",
        "DROP TABLE raw.incidents",
    ):
        spark.sql(statement)
    open_lake(spark, root)
    assert (
        spark.table("staging.stg_incidents").count()
        == spark.table("warehouse.requests").count()
        == 1
    )


def test_raw_layer_is_readable_as_input_directory(spark, lake):
    lake.append(WEATHER, raw(spark, ("09:00", {})))
    assert read_raw(spark, f"{lake.root.uri}/raw", WEATHER).count() == 1


def test_append_keeps_duplicates_but_is_idempotent_per_load_id(spark, lake):
    df = raw(spark, ("09:00", {}), ("09:00", {}))
    for load_id in (None, None, "monday", "monday"):
        assert lake.append(WEATHER, df, load_id).count() == 2
    assert lake.read("raw", "weather").count() == 6


def test_null_required_field_fails_entire_append(spark, lake):
    df = frame(
        spark,
        RAW_SCHEMA,
        [(at("09:00"), "test", "{}")] * 20 + [(at("09:00"), None, "{}")],
    )
    with pytest.raises(PySparkException, match="Required field source"):
        lake.append(WEATHER, materialize(df), "monday")
    assert (
        lake.append(WEATHER, df.dropna(), "monday").count()
        == lake.read("raw", "weather").count()
        == 20
    )


def test_attached_raw_tables_are_read_only(spark, messy_dir):
    with pytest.raises(PermissionError):
        open_lake(spark, raw_dir=messy_dir).append(WEATHER, raw(spark))


def test_publish_replaces_table_atomically(spark, lake):
    lake.publish_table("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="made to fail"):
        lake.publish_table("numbers", inject_failure(spark.range(9)))
    assert lake.read("warehouse", "numbers").count() == 3
    assert lake.publish_table("numbers", spark.range(5)).count() == 5
    assert lake.publish_table("numbers", spark.range(0).toDF("renamed")).columns == [
        "renamed"
    ]


def test_date_partitions_are_overwritten_and_cleared_atomically(spark, tmp_path):
    table = DatedTable(Folder(spark, tmp_path / "with space"), "date")
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    table.replace_days(
        frame(spark, "date date, n int", [(monday, 1), (tuesday, 2), (None, 3)])
    )
    original_df = table.read()
    updates_df = frame(spark, "date date, n int", [(tuesday, 9)])

    with pytest.raises(PySparkException, match="made to fail"):
        table.replace_days(inject_failure(materialize(updates_df)), {UNDATED})
    assert collect_tuples(table.read()) == collect_tuples(original_df)

    table.replace_days(updates_df, {UNDATED})
    assert collect_tuples(table.read()) == [(monday, 1), (tuesday, 9)]
    assert collect_tuples(table.read({"2024-03-04"})) == [(monday, 1)]
    assert collect_tuples(original_df) == [(None, 3), (monday, 1), (tuesday, 2)]


def test_concurrent_write_conflict_fails_without_data_loss(spark, tmp_path):
    first_writer, stale_writer = (
        DatedTable(Folder(spark, tmp_path), "date") for _ in range(2)
    )
    first_writer.replace_days(frame(spark, "date date", [(date(2024, 3, 4),)]))
    with pytest.raises(FileExistsError):
        stale_writer.replace_days(frame(spark, "date date", [(date(2024, 3, 5),)]))
    assert collect_tuples(DatedTable(Folder(spark, tmp_path), "date").read()) == [
        (date(2024, 3, 4),)
    ]


def test_only_folders_without_current_rows_are_listed_as_unused(spark, tmp_path):
    table = DatedTable(Folder(spark, tmp_path), "date")
    for day in (4, 5, 5):
        table.replace_days(frame(spark, "date date", [(date(2024, 3, day),)]))
    (unused_folder,) = table.unused_folders()
    assert not any(
        unused_folder.rsplit("/", 1)[1] in file for file in table.read().inputFiles()
    )


def test_out_of_range_timestamps_share_undated_partition(spark, tmp_path):
    table = DatedTable(Folder(spark, tmp_path), "time")
    table.replace_days(
        spark.range(1000).selectExpr(
            "timestamp_seconds(1709542800000 + id * 86400) AS time"
        )
    )
    assert (table.read({UNDATED}).count(), len(table.read().inputFiles())) == (1000, 1)


def test_small_upserts_have_bounded_write_amplification(spark, tmp_path):
    table = KeyedTable(Folder(spark, tmp_path), "date", ["date", "id"], ["version"])
    for batch in range(20):
        ids = spark.range(batch * 2000, batch * 2000 + 2100, numPartitions=1)
        table.upsert(
            ids.selectExpr(
                "date'2024-03-04' AS date",
                "id",
                f"{batch} AS version",
                "xxhash64(id) AS value",
            )
        )
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
    )
    assert 20 * 2100 < rows_written < 3 * 20 * 2100
    assert len(table.read().inputFiles()) < 12
    assert collect_tuples(table.read(), "id", "version") == [
        (n, min(n // 2000, 19)) for n in range(40_100)
    ]


def test_key_that_changes_partition_stays_unique_after_partial_compaction(
    spark, tmp_path
):
    table, rng, latest = (
        KeyedTable(Folder(spark, tmp_path), "date", ["id"], ["version"]),
        random.Random(0),
        {},
    )
    partition_dates = {
        "2024-03-04": date(2024, 3, 4),
        "2024-03-05": date(2024, 3, 5),
        UNDATED: None,
    }
    for version in (2, 4, 1, 5):
        rows = [
            (key, version, rng.choice(list(partition_dates.values())))
            for key in rng.sample(range(60), 45)
        ]
        table.upsert(frame(spark, "id int, version int, date date", rows))
        table.compact({"2024-03-05"})
        latest |= {row[0]: max(row, latest.get(row[0], row)) for row in rows}
    assert collect_tuples(table.read()) == sorted(latest.values())
    for partition, day in partition_dates.items():
        assert collect_tuples(table.read({partition})) == sorted(
            row for row in latest.values() if row[2] == day
        )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(spark.range(1)).inputFiles()[0]
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_task_does_not_cancel_concurrent_tasks(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
