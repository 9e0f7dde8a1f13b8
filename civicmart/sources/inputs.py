"""The input tables and their declared schemas.

Table ``NAME`` is stored at ``<data_dir>/NAME.parquet``. A lake's raw layer uses the same layout, so
``<root>/raw`` is a valid ``data_dir`` for any job that reads only snapshots.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from civicmart.feeds import FEEDS, Feed
from civicmart.session import configure
from civicmart.sources.append_log import AppendLog
from civicmart.sources.folders import Folder

# One complete response per row. All three fields are required.
RAW_SCHEMA = "ingested_at timestamp, source string, raw_data string"
RAW_COLUMNS = ("ingested_at", "source", "raw_data")

SCHEMAS = {
    "raw_weather": RAW_SCHEMA,
    "raw_transit": RAW_SCHEMA,
    "raw_incidents": RAW_SCHEMA,
    "feed_responses": (
        "response_id bigint, feed string, run_id bigint, scheduled_at timestamp, attempt int, "
        "fetched_at timestamp, status_code int, body binary"
    ),
    "append_batches": f"batch_id bigint, feed string, {RAW_SCHEMA}",
    "provider_requests": (
        "row_id bigint, service_request_id string, requested_datetime timestamp, "
        "updated_datetime timestamp, status_description string, status_notes string, "
        "agency_responsible string, service_name string, service_subtype string, address string, "
        "lat string, long string, neighborhoods_sffind_boundaries string, source string"
    ),
    "expected_fields": "feed string, field_path string, kind string",
}

# Streams process a backlog in micro-batches of about this size, so an interruption loses little work.
BYTES_PER_BATCH = 2**40


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def raw_name(feed: Feed) -> str:
    """Return the name of the input table that holds a feed's snapshots."""
    return f"raw_{feed.name}"


def snapshot_log(folder: Folder) -> AppendLog:
    """Open the raw table in a folder as an append log."""
    return AppendLog(folder, RAW_SCHEMA, "ingested_at", required=RAW_COLUMNS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(data_dir, name)
    if SCHEMAS[name] == RAW_SCHEMA:
        path = snapshot_log(Folder(spark, path)).location()
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .options(**_read_options(name))
        .parquet(path)
    )


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the full snapshot history of one feed."""
    return read_table(spark, data_dir, raw_name(feed))


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the full snapshot history of every feed."""
    return {feed: read_raw(spark, data_dir, feed) for feed in FEEDS}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # By default the file source skips files that are a week older than the newest it has seen.
    options = _read_options(name) | {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": bytes_per_batch,
    }
    # A plain path must be a folder, while a glob may match a folder or a single file.
    path_glob = re.sub(r"[^/]+$", r"{\g<0>}", table_path(data_dir, name))
    return (
        configure(spark)
        .readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(path_glob)
    )


def _read_options(name: str) -> dict[str, bool]:
    """Enable recursive file lookup for snapshot tables, which may store each load in a subfolder."""
    return {"recursiveFileLookup": SCHEMAS[name] == RAW_SCHEMA}
