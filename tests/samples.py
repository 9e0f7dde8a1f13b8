"""Builders for small test payloads and tables. All data is synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from civicmart.sources.inputs import RAW_SCHEMA, SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse a naive UTC datetime, matching what Spark returns. The date defaults to 2024-03-04."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-04 {text}")


def epoch(text: str) -> int:
    return int(at(text).replace(tzinfo=UTC).timestamp())


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(SCHEMAS.get(schema, schema), rows))


def add_file(data_dir: Path | str, table: str, rows: Iterable[tuple | dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(SCHEMAS[table], rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def read_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def snapshot(time: str, payload: object) -> tuple:
    """Build a raw table row. String payloads are used as is; anything else is serialized to JSON."""
    return (
        at(time),
        "test",
        payload if isinstance(payload, str) else json.dumps(payload),
    )


def raw(spark: SparkSession, *snapshots: tuple[str, object]) -> DataFrame:
    return frame(spark, RAW_SCHEMA, [snapshot(*pair) for pair in snapshots])


def forecast(times: list, **measures: list) -> dict:
    return {"hourly": {"time": times, **measures}}


def trip(
    trip_id: object, route_id: object, time: object, **delay_by_stop: object
) -> dict:
    """Build a transit feed entity. ``time`` becomes epoch seconds if it is a time string, else passes through."""
    stops = [
        {"StopId": stop, "Arrival": {"Delay": delay}}
        for stop, delay in delay_by_stop.items()
    ]
    timestamp = epoch(time) if isinstance(time, str) and ":" in time else time
    update = {
        "Trip": {"TripId": trip_id, "RouteId": route_id},
        "Timestamp": timestamp,
        "StopTimeUpdates": stops,
    }
    return {"TripUpdate": update}


def trips(*entities: object) -> dict:
    return {"Entities": list(entities)}


def request(
    request_id: object,
    status: object = "Open",
    neighborhood: object = "North",
    **overrides: object,
) -> dict:
    """Build an incident feed record."""
    return {
        "service_request_id": request_id,
        "requested_datetime": "2024-03-04T10:00:00.000",
        "status_description": status,
        "service_name": "Graffiti",
        "neighborhoods_sffind_boundaries": neighborhood,
    } | overrides


def response(
    response_id: int,
    feed: str,
    body: bytes | None,
    status: int | None = 200,
    time: str = "09:00",
) -> tuple:
    """Build a fetch log row for a first attempt, using ``response_id`` as the run ID."""
    return response_id, feed, response_id, at(time), 1, at(time), status, body
