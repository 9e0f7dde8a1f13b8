"""Jobs that load the raw layer from the tables in ``data_dir``. Pass ``root`` to use a persistent lake."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS, INCIDENTS, RECORD_CAP, TRANSIT, WEATHER, Feed
from civicmart.ingest import archive, batches, landing, provider
from civicmart.operators.combine import union_all
from civicmart.session import materialize, scratch_folder
from civicmart.sources.inputs import read_all_raw, read_table
from civicmart.sources.lake import RAW, open_lake
from civicmart.sources.response_files import read_response_files

DEFAULT_PULL_AT = datetime(2027, 1, 7, 2, 0, 0, 750_000, tzinfo=UTC)
DEFAULT_BACKFILL_AT = datetime(2027, 1, 8, 2, tzinfo=UTC)


def ingest_weather(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the fetched forecasts and return the raw weather table."""
    return _ingest(spark, data_dir, root, WEATHER)


def ingest_transit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the fetched trip updates, stripping the byte-order mark, and return the raw transit table."""
    return _ingest(spark, data_dir, root, TRANSIT)


def ingest_incidents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the fetched pulls and return the raw incident table with each pull's record count."""
    return landing.with_record_count(_ingest(spark, data_dir, root, INCIDENTS))


def ingest_response_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest a directory with one file per response, and return one row per ingested file.

    Empty files are quarantined like any other invalid response. Files whose feed, id and timestamp
    cannot be parsed from the path are also quarantined, with the path as the excerpt.
    """
    # Opening small files dominates the cost, so materialize them into one table first.
    files = materialize(read_response_files(spark, data_dir))
    lake = open_lake(spark, root)
    has_valid_path = F.expr(
        "feed IS NOT NULL AND response_id IS NOT NULL AND fetched_at IS NOT NULL"
    )
    landing.land_responses(lake, files.filter(has_valid_path))
    landing.quarantine_misnamed(lake, files.filter(~has_valid_path))
    return union_all(
        landing.select_valid_responses(files.filter(has_valid_path), feed)
        for feed in FEEDS
    )


def rejected_responses(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine every invalid response with its rejection reason and a body excerpt."""
    responses = read_table(spark, data_dir, "feed_responses")
    return landing.quarantine(
        open_lake(spark, root, feeds=[]), responses, strict=strict
    )


def pull_recent_incidents(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_PULL_AT,
    lookback: timedelta = provider.LOOKBACK,
    cap: int = RECORD_CAP,
) -> DataFrame:
    """Store the provider's recent requests as one snapshot and return its records."""
    requests = read_table(spark, data_dir, "provider_requests")
    snapshot = provider.pull_recent(
        open_lake(spark, root, feeds=[INCIDENTS]), requests, as_of, lookback, cap
    )
    return provider.explode_snapshot_records(
        snapshot, "service_request_id", "requested_datetime", "status_notes"
    ).select(
        "position",
        "service_request_id",
        F.col("requested_datetime").alias("requested_text"),
        "status_notes",
        (F.col("record_count") == cap).alias("maybe_truncated"),
    )


def backfill_incident_pages(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_page_at: datetime = DEFAULT_BACKFILL_AT,
    page_size: int = RECORD_CAP,
) -> DataFrame:
    """Backfill the provider's full history in pages and return their records."""
    requests = read_table(spark, data_dir, "provider_requests")
    snapshots = provider.backfill(
        open_lake(spark, root, feeds=[INCIDENTS]), requests, first_page_at, page_size
    )
    return provider.explode_snapshot_records(
        snapshots, "service_request_id", "requested_datetime", "address"
    ).select(
        "ingested_at",
        "position",
        "service_request_id",
        F.col("requested_datetime").alias("requested_text"),
        "address",
    )


def append_raw_batches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the valid incoming batches and return the validation results for all batches."""
    return batches.append_batches(
        open_lake(spark, root), read_table(spark, data_dir, "append_batches")
    )


def archive_and_restore_raw(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Export the raw tables as JSON Lines, restore them into a lake, and return its daily volume metrics.

    Both steps append only missing rows, so the job is idempotent. Without an ``archive_dir``, the
    export is a trial run written to the shared scratch directory.
    """
    archive_dir = archive_dir or scratch_folder(spark)
    lake = open_lake(spark, root)
    archive.write_archive(read_all_raw(spark, data_dir), archive_dir)
    archive.restore_archive(lake, archive_dir)
    return archive.compute_daily_volume(
        {feed: lake.read(RAW, feed.name) for feed in FEEDS}
    )


def _ingest(
    spark: SparkSession, data_dir: str, root: str | None, feed: Feed
) -> DataFrame:
    lake = open_lake(spark, root, feeds=[feed])
    landing.land_responses(lake, read_table(spark, data_dir, "feed_responses"), [feed])
    return lake.read(RAW, feed.name)
