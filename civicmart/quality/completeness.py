"""Completeness checks that reconcile staging with the raw layer and the provider's request list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.models.staging import StagingModel
from civicmart.operators.ranking import latest_per_key

MATCH_CLASSES = ("same_status", "stale_status", "never_pulled", "not_at_provider")


def audit_version_counts(model: StagingModel, raw: DataFrame) -> DataFrame:
    """Count dropped, superseded and kept versions, plus nulled values, per ingestion date.

    Grouping sets let both aggregations share one parse. Grouping by snapshot counts the ingested
    versions; grouping by key gives the latest version's ingestion date without ranking.
    """
    versions = model.all_versions(
        raw.withColumn("snapshot", F.monotonically_increasing_id())
    ).select(
        "snapshot",
        *model.keys,
        "ingested_at",
        "nulled_values",
        F.isnull(model.required).alias("is_dropped"),
    )
    version_counts = versions.groupingSets(
        [["snapshot"], model.keys], "snapshot", *model.keys
    ).agg(
        F.max("ingested_at").alias("ingested_at"),
        F.count("*").alias("versions"),
        F.count_if("is_dropped").alias("dropped"),
        F.sum("nulled_values").alias("nulled_values"),
    )
    is_snapshot = F.isnotnull("snapshot")
    ingest_date = F.to_date("ingested_at").alias("ingest_date")
    daily_counts = version_counts.groupBy(ingest_date).agg(
        F.count_if(is_snapshot).alias("fruitful_snapshots"),
        F.count(model.required).alias("kept"),
        *(
            F.sum(F.when(is_snapshot, F.col(name))).alias(name)
            for name in ("versions", "dropped", "nulled_values")
        ),
    )
    snapshot_counts = raw.groupBy(ingest_date).agg(F.count("*").alias("snapshots"))
    return (
        snapshot_counts.join(daily_counts, "ingest_date", "left")
        .fillna(0)
        .selectExpr(
            "ingest_date",
            "snapshots",
            "snapshots - fruitful_snapshots AS barren_snapshots",
            "versions",
            "dropped",
            "versions - dropped - kept AS superseded",
            "kept",
            "nulled_values",
        )
    )


def find_duplicate_request_ids(requests: DataFrame) -> DataFrame:
    """Return duplicate provider request ids with their row count, row id range and distinct status count."""
    return (
        requests.filter("service_request_id IS NOT NULL")
        .groupBy("service_request_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count_distinct("status_description").alias("statuses"),
        )
        .filter("occurrences > 1")
    )


def reconcile(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Count ids per request date whose staged status matches the provider, is stale, or that exist on one side only.

    Both sides have one row per id before the join, so the join key is not skewed.
    """
    key = "service_request_id"
    provider_requests = latest_per_key(
        requests.filter(F.isnotnull(key)), [key], ["updated_datetime", "row_id"]
    )
    staged_requests = staged.select(
        key, "status", "ingested_at", F.col("requested_datetime").alias("staged_time")
    )
    match_class = (
        F.when(F.isnull("ingested_at"), "never_pulled")
        .when(F.isnull("row_id"), "not_at_provider")
        .when(
            F.lower("status").eqNullSafe(F.lower("status_description")), "same_status"
        )
        .otherwise("stale_status")
    )
    requested_at = F.when(F.isnull("row_id"), F.col("staged_time")).otherwise(
        F.col("requested_datetime")
    )
    return (
        provider_requests.join(staged_requests, key, "full")
        .select(
            F.to_date(requested_at).alias("request_date"), match_class.alias("match")
        )
        .groupBy("request_date")
        .agg(
            *(F.count_if(F.col("match") == name).alias(name) for name in MATCH_CLASSES)
        )
    )
