"""Responses stored as one binary file each.

A poller stores a body as ``feed=<feed>/<response_id>_<fetched_at>_<status_code>.body``, with the
time in epoch microseconds and ``none`` as the status of an attempt that timed out. The path may
include additional ``name=value`` partition folders in between, such as one per day.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.session import configure

_FILE_NAME = r"/(-?\d+)_(-?\d+)_(-?\d+|none)\.body$"
_FEED_FOLDER = r".*/feed=([^/]*)/"


def response_file_path() -> Column:
    """Build the relative file path for a row of the fetch log."""
    feed = F.replace(F.url_encode("feed"), F.lit("+"), F.lit("%20"))
    status = F.coalesce(F.col("status_code").cast("string"), F.lit("none"))
    return F.format_string(
        "feed=%s/%d_%d_%s.body",
        feed,
        "response_id",
        F.unix_micros("fetched_at"),
        status,
    )


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as a response row with its ``path``. A malformed file name yields a null ``fetched_at``.

    The fetch time is parsed from the name, because the modification time changes when a file is copied.
    An empty file has a null body.
    """
    files_df = configure(spark).read.load(
        folder, "binaryFile", recursiveFileLookup=True
    )
    # Spark's scan skips empty files, so recover them from its existing file listing.
    paths_df = spark.createDataFrame(
        pa.table(
            {"path": pa.array(map(_normalize_uri, files_df.inputFiles()), pa.string())}
        )
    )
    non_empty_df = files_df.select("path", "content")
    all_files_df = non_empty_df.unionByName(
        paths_df.join(files_df, "path", "anti"), allowMissingColumns=True
    )
    response_id, fetched_at, status_code = (
        F.regexp_extract("path", _FILE_NAME, group) for group in (1, 2, 3)
    )
    return all_files_df.select(
        "path",
        response_id.try_cast("long").alias("response_id"),
        F.try_url_decode(
            F.nullif(F.regexp_extract("path", _FEED_FOLDER, 1), F.lit(""))
        ).alias("feed"),
        F.timestamp_micros(fetched_at.try_cast("long")).alias("fetched_at"),
        status_code.try_cast("int").alias("status_code"),
        F.col("content").alias("body"),
    )


def _normalize_uri(uri: str) -> str:
    """Normalize a URI from ``inputFiles`` to match the scan's ``path`` column."""
    return unquote(uri).replace(":///", ":/", 1)
