"""Convert the provider's service requests into raw snapshots for daily pulls and backfills."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.feeds import INCIDENTS, RECORD_CAP
from civicmart.functions.times import MICROS_PER_SECOND, floor_div
from civicmart.ingest.landing import build_raw_columns, warn_about_capped_pulls
from civicmart.operators.sequences import first_by_id, with_row_index
from civicmart.sources.lake import Lake

LOOKBACK = timedelta(hours=24)

# The feed's timestamp format: UTC with millisecond precision and no time zone suffix.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# A full page is about 25 MB of text, and a task holds its pages in memory while building them.
_PAGES_PER_TASK = 4


def filter_to_lookback(
    requests: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep requests made since ``as_of`` (truncated to seconds) minus ``lookback``, with no upper bound."""
    return requests.filter(
        F.col("requested_datetime") >= F.lit(as_of.replace(microsecond=0) - lookback)
    )


def serialize_record(requests: DataFrame) -> Column:
    """Serialize a request in the feed's format: a JSON object of strings, omitting ``row_id`` and nulls."""
    fields = (
        (
            F.date_format(name, TIMESTAMP_FORMAT)
            if dtype == "timestamp"
            else F.col(name).cast("string")
        ).alias(name)
        for name, dtype in requests.dtypes
        if name != "row_id"
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def pull_recent(
    lake: Lake,
    requests: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
    cap: int = RECORD_CAP,
) -> DataFrame:
    """Append one snapshot with the first ``cap`` recent requests by ``row_id``, and return it as stored.

    The cap limits the data sent to the single task that writes the snapshot. A pull that reaches the
    cap is still stored, with a warning; use ``backfill`` to load more.
    """
    records = first_by_id(filter_to_lookback(requests, as_of, lookback), "row_id", cap)
    payload = records.select("row_id", serialize_record(requests).alias("record")).agg(
        _collect_json_array()
    )
    snapshot = payload.select(
        *build_raw_columns(INCIDENTS, F.lit(as_of), F.col("records"))
    )
    stored_snapshot = lake.append(INCIDENTS, snapshot)
    warn_about_capped_pulls(stored_snapshot, cap)
    return stored_snapshot


def backfill(
    lake: Lake,
    requests: DataFrame,
    first_page_at: datetime,
    page_size: int = RECORD_CAP,
) -> DataFrame:
    """Append all requests as consecutive pages in ``row_id`` order, and return them as stored.

    Page ``n`` is timestamped ``n`` seconds after ``first_page_at``. The load id is also derived from
    ``first_page_at``, so a retry does not write duplicate pages.
    """
    num_pages = math.ceil(requests.count() / page_size)
    parallelism = lake.spark.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_pages, parallelism), math.ceil(num_pages / _PAGES_PER_TASK)
    )
    page_time = F.timestamp_micros(
        F.unix_micros(F.lit(first_page_at)) + F.col("page") * MICROS_PER_SECOND
    )
    snapshots = (
        with_row_index(requests, "row_id")
        .withColumn("page", floor_div(F.col("position"), page_size))
        .withColumn("task", (F.col("page") % num_partitions).cast("int"))
        .repartitionById(num_partitions, "task")
        .withColumn("record", serialize_record(requests))
        .groupBy("task", "page")
        .agg(_collect_json_array())
        .select(*build_raw_columns(INCIDENTS, page_time, F.col("records")))
    )
    return lake.append(
        INCIDENTS, snapshots, load=f"backfill-{first_page_at.timestamp():.6f}"
    )


def explode_snapshot_records(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Explode this module's snapshots to one row per record, with ``position``, ``record_count`` and ``fields``."""
    schema = f"array<struct<{', '.join(f'{field}: string' for field in fields)}>>"
    parsed = snapshots.select(
        "ingested_at", F.from_json("raw_data", schema).alias("records")
    )
    # An inner explode would make Spark infer a filter on the array, parsing the JSON a second time.
    records = parsed.select(
        "ingested_at",
        F.array_size("records").alias("record_count"),
        F.posexplode_outer("records").alias("position", "record"),
    )
    return records.filter("position IS NOT NULL").select(
        "ingested_at", "record_count", F.col("position").cast("long"), "record.*"
    )


def _collect_json_array() -> Column:
    """Aggregate a page's records into one JSON array ordered by ``row_id``."""
    sorted_records = F.sort_array(F.collect_list(F.struct("row_id", "record")))[
        "record"
    ]
    return F.concat(F.lit("["), F.array_join(sorted_records, ","), F.lit("]")).alias(
        "records"
    )
