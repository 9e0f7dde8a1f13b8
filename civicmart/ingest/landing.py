"""Validate fetched responses, append the valid ones to the raw tables and quarantine the rest.

A response has ``response_id``, ``feed``, ``fetched_at``, ``status_code`` and ``body``. It is valid if
its status is exactly 200 and its body is a single UTF-8 encoded JSON value of any shape. Payload
content is validated later, by staging and the quality checks. Landing requires no shuffle.
"""

import logging
import uuid
from codecs import BOM_UTF8
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS, INCIDENTS, RECORD_CAP, Feed
from civicmart.functions.json_sql import is_json
from civicmart.sources.append_log import DATE_COLUMN, require_not_null
from civicmart.sources.lake import Lake

logger = logging.getLogger(__name__)

BAD_STATUS, BAD_ENCODING, BAD_JSON = REJECT_REASONS = (
    "bad_status",
    "bad_encoding",
    "bad_json",
)
BAD_NAME = "bad_name"
EXCERPT_LENGTH = 500

_REJECTED = "rejected"


class RejectedResponseError(RuntimeError):
    """Raised in strict mode when a response fails validation."""


def decode_body(body: Column) -> Column:
    """Decode the body as UTF-8, stripping at most one leading byte-order mark. Invalid UTF-8 returns null."""
    without_bom = F.substr(body, F.lit(len(BOM_UTF8) + 1))
    content = F.when(F.startswith(body, F.lit(BOM_UTF8)), without_bom).otherwise(body)
    return F.try_validate_utf8(content.cast("string"))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the decoded ``text`` and the first applicable rejection ``reason``, which is null if valid."""
    reason = (
        F.when(~F.col("status_code").eqNullSafe(200), BAD_STATUS)
        .when(F.col("body").isNotNull() & F.col("text").isNull(), BAD_ENCODING)
        .when(~F.expr(is_json("text")), BAD_JSON)
    )
    return responses.withColumn("text", decode_body(F.col("body"))).withColumn(
        "reason", reason
    )


def build_raw_columns(feed: Feed, fetched_at: Column, payload: Column) -> list[Column]:
    """Build the column expressions for a raw table row.

    ``ingested_at`` is the fetch time, since processing time would give all versions in a batch the same timestamp.
    """
    return [
        fetched_at.alias("ingested_at"),
        F.lit(feed.source).alias("source"),
        payload.alias("raw_data"),
    ]


def select_valid_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's valid responses as ``response_id`` and ``feed`` followed by the raw columns."""
    valid_responses = validate_responses(
        responses.filter(F.col("feed") == feed.name)
    ).filter("reason IS NULL")
    return valid_responses.select(
        "response_id",
        "feed",
        *build_raw_columns(feed, F.col("fetched_at"), F.col("text")),
    )


def rejected(responses: DataFrame) -> DataFrame:
    """Return the invalid responses, each with its rejection reason and a body excerpt."""
    return (
        validate_responses(responses)
        .filter("reason IS NOT NULL")
        .select(*_quarantine_columns())
    )


def quarantine(
    lake: Lake, responses: DataFrame, load: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine and report invalid responses. With ``strict``, raise an error if there are any."""
    return _report_quarantined(
        lake, lake.quarantine.append(rejected(responses), load), strict
    )


def quarantine_misnamed(lake: Lake, files: DataFrame) -> DataFrame:
    """Quarantine and report response files whose ``path`` does not follow the naming convention."""
    rejected_rows = files.withColumns(
        {"reason": F.lit(BAD_NAME), "text": F.col("path")}
    ).select(*_quarantine_columns())
    return _report_quarantined(
        lake, lake.quarantine.append(rejected_rows), strict=False
    )


def land_responses(
    lake: Lake,
    responses: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    load: str | None = None,
    strict: bool = False,
) -> None:
    """Ingest the responses of the given feeds without deduplicating. Other feeds are ignored.

    Each response is read, validated and written once, partitioned by destination. Each partition is then
    committed as a load of its table. Files contain both raw and quarantine columns; each table reads its own.

    Passing a ``load`` id makes the call idempotent: a retry adds only what an interrupted run did not commit.
    With ``strict``, a single rejected response prevents all responses from being ingested.
    """
    load, temp_dir, is_valid = (
        load or uuid.uuid4().hex,
        lake.root / f"_landing/{uuid.uuid4().hex}",
        F.isnull("reason"),
    )
    source_by_feed = F.create_map(
        *(F.lit(value) for feed in feeds for value in (feed.name, feed.source))
    )
    routed_responses = validate_responses(
        responses.filter(F.col("feed").isin([feed.name for feed in feeds]))
    ).select(
        F.when(is_valid, F.col("feed")).otherwise(_REJECTED).alias("destination"),
        F.to_date("fetched_at").alias(DATE_COLUMN),
        F.when(is_valid, require_not_null("fetched_at")).alias("ingested_at"),
        source_by_feed[F.col("feed")].alias("source"),
        F.when(is_valid, F.col("text")).alias("raw_data"),
        *_quarantine_columns(),
    )
    if not all(log.has(load) for log in (lake.quarantine, *map(lake.raw_log, feeds))):
        routed_responses.write.parquet(
            temp_dir.uri, partitionBy=["destination", DATE_COLUMN]
        )

    _report_quarantined(
        lake, lake.quarantine.adopt(temp_dir / f"destination={_REJECTED}", load), strict
    )
    stored_by_feed = {
        feed: lake.adopt(feed, temp_dir / f"destination={feed.name}", load)
        for feed in feeds
    }
    if INCIDENTS in stored_by_feed:
        warn_about_capped_pulls(stored_by_feed[INCIDENTS])


def with_record_count(pulls: DataFrame, cap: int = RECORD_CAP) -> DataFrame:
    """Add each pull's ``record_count`` (null for non-array payloads) and a ``maybe_truncated`` flag."""
    with_counts = pulls.withColumn(
        "record_count", F.json_array_length("raw_data").cast("long")
    )
    return with_counts.withColumn(
        "maybe_truncated", F.col("record_count").eqNullSafe(cap)
    )


def find_capped_pulls(pulls: DataFrame, cap: int = RECORD_CAP) -> DataFrame:
    """Return the timestamps of pulls with exactly ``cap`` records, which may have been truncated."""
    candidates = pulls.filter(F.octet_length("raw_data") > 2 * cap)
    return (
        with_record_count(candidates, cap)
        .filter("maybe_truncated")
        .select("ingested_at")
    )


def warn_about_capped_pulls(pulls: DataFrame, cap: int = RECORD_CAP) -> None:
    """Log one warning for each pull that hit the record cap."""
    for pull in find_capped_pulls(pulls, cap).hint("rebalance").toLocalIterator():
        logger.warning(
            "The pull of %s has exactly %d records and may be cut off",
            pull.ingested_at,
            cap,
        )


def _quarantine_columns() -> list[Column | str]:
    """Return the quarantine table columns to select from validated responses."""
    excerpt = F.when(
        F.isnotnull("reason"), F.substring("text", 1, EXCERPT_LENGTH)
    ).alias("excerpt")
    return ["response_id", "feed", "fetched_at", "status_code", "reason", excerpt]


def _report_quarantined(lake: Lake, quarantined: DataFrame, strict: bool) -> DataFrame:
    if strict and (first := quarantined.orderBy("fetched_at", "response_id").first()):
        raise RejectedResponseError(
            f"Response {first.response_id} of feed {first.feed} has {first.reason}, "
            f"with status {first.status_code}: {first.excerpt}"
        )
    if count := quarantined.count():
        logger.warning(
            "%d responses did not land; see %s", count, lake.quarantine.folder.uri
        )
    return quarantined
