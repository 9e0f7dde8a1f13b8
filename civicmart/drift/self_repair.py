"""Automatically repair unexpected schema drift: detect it, derive and validate fixes, apply them and rebuild."""

import logging
from collections.abc import Callable, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.drift.matching import match_unknown_fields
from civicmart.drift.mending import FieldMapping, PayloadRepairer
from civicmart.feeds import FEEDS, Feed
from civicmart.models.staging import STAGING_MODELS
from civicmart.models.warehouse import TABLES_BY_FEED
from civicmart.plans.build import get_error_message, rebuild
from civicmart.session import materialize, run_concurrently
from civicmart.sources.lake import Lake

logger = logging.getLogger(__name__)

_APPLIED_FIXES_SCHEMA = pa.schema(
    {"feed": pa.string(), "field_path": pa.string(), "rebuilt": pa.bool_()}
)


def repair_drift(
    lake: Lake, expected_fields: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Repair drift where possible, rebuild the affected feeds and report on every undocumented field.

    Fixes are applied in a view between the raw table and the staging model, so snapshots are never
    modified and later builds reuse the fixes. A field's ``outcome`` is ``repaired``, ``fix_rejected``
    (its fix failed validation), ``ambiguous`` (the match needs manual review) or ``left_alone`` (it
    replaces no documented field). ``rebuilt`` indicates whether a repaired feed's rebuild succeeded.
    """
    field_rows = expected_fields.collect()
    documented_paths = {
        feed.name: sorted(row.field_path for row in field_rows if row.feed == feed.name)
        for feed in feeds
    }
    raw_by_feed = {
        feed: lake.spark.table(STAGING_MODELS[feed].admitted_in(lake)) for feed in feeds
    }
    matches = materialize(match_unknown_fields(raw_by_feed, documented_paths))
    unambiguous_matches = (
        matches.filter("is_clear").select("feed", *FieldMapping._fields).collect()
    )

    def apply_fixes(feed: Feed) -> list[dict]:
        fixes = sorted(
            FieldMapping(*fix)
            for feed_name, *fix in unambiguous_matches
            if feed_name == feed.name
        )
        return (
            _repair_feed(lake, feed, documented_paths[feed.name], fixes)
            if fixes
            else []
        )

    applied_fixes = pa.Table.from_pylist(
        [
            row
            for rows in run_concurrently(lake.spark, apply_fixes, feeds)
            for row in rows
        ],
        _APPLIED_FIXES_SCHEMA,
    )
    outcome = (
        F.when(F.isnull("drift"), "left_alone")
        .when(~F.col("is_clear"), "ambiguous")
        .when(F.isnull("rebuilt"), "fix_rejected")
        .otherwise("repaired")
    )
    report = matches.join(
        lake.spark.createDataFrame(applied_fixes), ["feed", "field_path"], "left"
    )
    return lake.publish_table(
        "drift_repairs", report.withColumn("outcome", outcome).drop("is_clear")
    )


def undo_repair(lake: Lake, feed: Feed) -> None:
    """Reset a feed's repair view so staging reads the original snapshots. Tables are updated on the next build."""
    model = STAGING_MODELS[feed]
    lake.publish_view(model.mended_name, f"SELECT * FROM {model.admitted_in(lake)}")


def _repair_feed(
    lake: Lake, feed: Feed, documented_paths: list[str], fixes: list[FieldMapping]
) -> list[dict]:
    """Apply the fixes that cause no staging errors or data loss, then rebuild the feed's tables.

    Validation stages only the snapshots that a fix could change and skips ranking to avoid a shuffle.
    """
    model = STAGING_MODELS[feed]
    source_table = model.admitted_in(lake)
    affected_sql = f"(SELECT * FROM {source_table} WHERE {PayloadRepairer(documented_paths, fixes).symptom_sql})"

    def count_non_nulls(snapshots_sql: str, strict: bool) -> DataFrame:
        versions = model.versions(lake.spark.sql(snapshots_sql), strict=strict)
        return versions.agg(F.lit(strict), F.array(*map(F.count, model.columns)))

    def validate_fixes(candidate_fixes: list[FieldMapping]) -> bool:
        repaired_counts = count_non_nulls(
            PayloadRepairer(documented_paths, candidate_fixes).view_sql(affected_sql),
            strict=True,
        )
        try:
            (_, before), (_, after) = sorted(
                count_non_nulls(affected_sql, strict=False)
                .union(repaired_counts)
                .collect()
            )
        except (PySparkException, Py4JJavaError) as error:
            logger.warning(
                "A trial of %d fixes for feed %s fails: %s",
                len(candidate_fixes),
                feed.name,
                get_error_message(error),
            )
            return False
        return all(new >= old for old, new in zip(before, after, strict=True))

    if not (valid_fixes := _select_valid_fixes(fixes, validate_fixes, [])):
        return []
    lake.publish_view(
        model.mended_name,
        PayloadRepairer(documented_paths, valid_fixes).view_sql(source_table),
    )
    if not TABLES_BY_FEED[feed]:
        model.publish(lake)
    rebuilt = not (
        TABLES_BY_FEED[feed] and rebuild(lake, [feed], calendar=False).failures
    )
    return [
        {"feed": feed.name, "field_path": fix.field_path, "rebuilt": rebuilt}
        for fix in valid_fixes
    ]


def _select_valid_fixes(
    fixes: list[FieldMapping],
    is_valid: Callable[[list[FieldMapping]], bool],
    accepted: list[FieldMapping],
) -> list[FieldMapping]:
    """Return ``accepted`` plus the fixes that validate with it, bisecting failed batches to limit validation runs."""
    if is_valid(accepted + fixes):
        return accepted + fixes
    if len(fixes) == 1:
        return accepted
    midpoint = len(fixes) // 2
    return _select_valid_fixes(
        fixes[midpoint:],
        is_valid,
        _select_valid_fixes(fixes[:midpoint], is_valid, accepted),
    )
