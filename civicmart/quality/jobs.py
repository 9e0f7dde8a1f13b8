"""Data quality jobs for the tables in ``data_dir`` and the models built from them.

If ``root`` is given, the jobs check the models published in that lake instead of rebuilding them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS, INCIDENTS, TRANSIT, WEATHER, Feed
from civicmart.models.published import Models
from civicmart.models.staging import STAGING_MODELS, STG_TRANSIT
from civicmart.models.warehouse import TABLES_BY_FEED
from civicmart.operators.combine import union_all, union_labelled
from civicmart.quality import (
    anomalies,
    assertions,
    completeness,
    consistency,
    payloads,
    polling,
    published,
)
from civicmart.session import materialize, run_concurrently
from civicmart.sources.inputs import read_all_raw, read_raw, read_table


def quality_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Evaluate the 22 declared column assertions over the nine models."""
    return assertions.evaluate_assertions(
        _collect_models(Models(spark, data_dir, root), FEEDS)
    )


def star_key_check(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check the grain of both fact tables and the referential integrity of their four foreign keys."""
    return assertions.check_star_keys(
        _collect_models(Models(spark, data_dir, root), [TRANSIT, INCIDENTS])
    )


def check_published_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run column assertions, star schema key checks and freshness checks on a published lake."""
    return published.check_published(
        _collect_models(Models(spark, f"{root}/raw", root, stored_only=True), FEEDS)
    )


def failing_staged_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the staged rows that fail each not-null assertion, so they can be traced to a snapshot."""
    models = Models(spark, data_dir, root)
    failing_rows = {
        model.name: assertions.rows_with_nulls(
            models.staged(model.feed), list(assertions.ASSERTIONS[model.name])
        )
        for model in STAGING_MODELS.values()
    }
    return union_labelled("model", failing_rows).select(
        "model",
        "column_name",
        F.coalesce("trip_id", "service_request_id").alias("record_id"),
        "stop_id",
        F.coalesce("recorded_at", "requested_datetime").alias("event_time"),
        "ingested_at",
    )


def payload_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored snapshot against its feed's expected top-level structure."""
    raw = read_all_raw(spark, data_dir)
    return union_labelled(
        "feed", {feed.name: payloads.check_shape(df, feed) for feed, df in raw.items()}
    )


def profile_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each weather snapshot."""
    return payloads.profile_weather(read_raw(spark, data_dir, WEATHER))


def profile_transit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transit snapshot."""
    return payloads.profile_transit(read_raw(spark, data_dir, TRANSIT))


def profile_incident_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each incident snapshot and flag possible truncation at the record limit."""
    return payloads.profile_incidents(read_raw(spark, data_dir, INCIDENTS))


def strict_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in incoming batches that would fail staging, before the batches are appended."""
    return payloads.find_unparseable_values(
        read_table(spark, data_dir, "append_batches").drop("source")
    )


def staging_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, superseded and kept raw records per feed and day."""
    counts_by_feed = {
        feed.name: completeness.audit_version_counts(STAGING_MODELS[feed], df)
        for feed, df in read_all_raw(spark, data_dir).items()
    }
    return union_labelled("feed", counts_by_feed)


def repeated_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the provider's request list."""
    return completeness.find_duplicate_request_ids(
        read_table(spark, data_dir, "provider_requests")
    )


def reconcile_incidents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile staged incidents with the provider's request list to count missing and stale records."""
    requests = read_table(spark, data_dir, "provider_requests")
    return completeness.reconcile(
        requests, Models(spark, data_dir, root).staged(INCIDENTS)
    )


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a feed's scheduled polls stored no snapshots."""
    return union_all(
        polling.poll_gaps(df, feed)
        for feed, df in read_all_raw(spark, data_dir).items()
    )


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots per feed and hour, including empty hours, to show when load peaks."""
    return polling.hourly_load(read_all_raw(spark, data_dir))


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate snapshots per feed and day."""
    raw = read_all_raw(spark, data_dir)
    return union_labelled(
        "feed",
        {feed.name: polling.count_duplicate_snapshots(df) for feed, df in raw.items()},
    )


def poll_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs per feed and day that succeeded on the first attempt, needed retries, failed or landed duplicates."""
    return polling.run_outcomes(read_table(spark, data_dir, "feed_responses"))


def transit_report_lateness(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure the ingestion lag of trip reports and redeliveries to size the refresh lookback window."""
    models = Models(spark, data_dir, root)
    return polling.report_lateness(
        STG_TRANSIT.versions(models.snapshots(TRANSIT), with_delays=False)
    )


def transit_corrections(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List stop updates whose route or delay changed in a later delivery."""
    return consistency.transit_corrections(
        STG_TRANSIT.versions(Models(spark, data_dir, root).snapshots(TRANSIT))
    )


def dimension_spelling_variants(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find routes and neighborhoods that are spelling variants of a more frequent value."""
    models = Models(spark, data_dir, root)
    routes = consistency.spelling_variants(models.staged(TRANSIT), "route_id")
    neighborhoods = consistency.spelling_variants(
        models.staged(INCIDENTS), "neighborhood"
    )
    return union_labelled(
        "dimension", {"dim_route": routes, "dim_neighborhood": neighborhoods}
    )


def detect_unusual_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots whose volume, null rates or mean values are outliers against their feed's baselines."""
    return anomalies.find_anomalous_snapshots(read_all_raw(spark, data_dir))


def _collect_models(models: Models, feeds: Sequence[Feed]) -> dict[str, DataFrame]:
    """Return the date dimension and the feeds' models by name, staging each feed only once."""
    tables = {"dim_date": models.table("dim_date")}
    staged = run_concurrently(
        tables["dim_date"].sparkSession,
        lambda feed: materialize(models.staged(feed)),
        feeds,
    )
    for feed, df in zip(feeds, staged, strict=True):
        tables |= {STAGING_MODELS[feed].name: df} | {
            name: models.table(name, df) for name in TABLES_BY_FEED[feed]
        }
    return tables
