"""Jobs that run end-to-end pipelines over the tables in ``data_dir``. Pass ``root`` to use a persistent lake."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS, INCIDENTS, TRANSIT
from civicmart.ingest.landing import select_valid_responses
from civicmart.models.staging import STG_INCIDENTS, STG_TRANSIT
from civicmart.operators.combine import null_safe_join, union_labelled
from civicmart.plans import adhoc
from civicmart.plans.build import get_model_layer, rebuild
from civicmart.plans.compaction import compact_raw
from civicmart.plans.incremental import LiveTables
from civicmart.plans.recovery import recover
from civicmart.quality.assertions import evaluate_assertions
from civicmart.session import scratch_folder, run_concurrently
from civicmart.sources.append_log import FILE_BYTES
from civicmart.sources.folders import Folder
from civicmart.sources.inputs import raw_name, read_raw, read_table, stream_table
from civicmart.sources.lake import (
    RAW,
    STAGING,
    Lake,
    CatalogNameConflictError,
    open_lake,
    reopen_lake,
)
from civicmart.streaming.landing import start_landing

logger = logging.getLogger(__name__)


def setup_layers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create the layers and raw tables, load the history, and rerun the setup to show that it is idempotent.

    Even without ``root``, this uses unprefixed layer names and reuses the same lake for the same
    ``data_dir``. If another lake owns those names, such a run falls back to prefixed ones with a warning.
    """
    try:
        lake = open_lake(
            spark, root or scratch_folder(spark, purpose=f"layers for {data_dir}")
        )
    except CatalogNameConflictError as error:
        if root is not None:
            raise
        lake = open_lake(spark)
        logger.warning("The layers are named %s*, because %s", lake.prefix, error)
    _load_history(lake, data_dir)
    lake.set_up()

    def summarize_table(df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )

    return union_labelled(
        "feed",
        {feed.name: summarize_table(lake.read(RAW, feed.name)) for feed in FEEDS},
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and publish all nine models, and list each with its layer, columns and row count."""

    def summarize_model(model: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(get_model_layer(model)).alias("layer"),
            F.lit("view" if get_model_layer(model) == STAGING else "table").alias(
                "stored_as"
            ),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    models = rebuild(open_lake(spark, root, raw_dir=data_dir)).require_success().models
    return union_labelled(
        "model",
        {model: summarize_model(model, df) for model, df in sorted(models.items())},
    )


def responses_to_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full pipeline: set up, land new responses on top of the history, rebuild, and run quality checks.

    Landing tracks which fetch log files it has processed, so a rerun on the same ``root`` ingests
    only new files. The result lists every relation with its row count and failed assertions.
    """
    lake = open_lake(spark, root)
    _load_history(lake, data_dir)
    start_landing(
        lake, stream_table(spark, data_dir, "feed_responses")
    ).awaitTermination()

    def count_rows(layer: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(layer).alias("layer"), F.count("*").alias("row_count"))

    models = rebuild(lake).require_success().models
    row_counts = {
        raw_name(feed): count_rows(RAW, lake.read(RAW, feed.name)) for feed in FEEDS
    }
    row_counts |= {
        model: count_rows(get_model_layer(model), df) for model, df in models.items()
    }
    failure_counts = (
        lake.publish_table("quality_report", evaluate_assertions(models))
        .groupBy(F.col("model").alias("relation"))
        .agg(
            F.count_if(~F.col("passed")).alias("failed_assertions"),
            F.sum("failures").alias("failures"),
        )
    )
    return (
        union_labelled("relation", row_counts)
        .join(failure_counts, "relation", "left")
        .fillna(0)
    )


def adhoc_sql_over_layers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    query: str = adhoc.ROUTE_COVERAGE_QUERY,
) -> DataFrame:
    """Run ad hoc SQL over the layers. The default query returns each route's stop counts and maximum delay.

    Referenced models are built first unless the lake has already published them.
    """
    return adhoc.answer(
        open_lake(
            spark, root, raw_dir=data_dir, feeds=adhoc.find_referenced_feeds(query)
        ),
        query,
    )


def merge_new_incidents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert newly fetched service requests and label each stored request as inserted, updated or kept.

    The history is read only if the table does not exist yet.
    """
    live = LiveTables(spark, root)
    model = STG_INCIDENTS
    if not live.staging(model).exists():
        live.stage(model, read_raw(spark, data_dir, INCIDENTS))
    version = F.struct(*model.version_order)
    before = (
        live.staging(model).read().select("service_request_id", version.alias("before"))
    )
    live.stage(
        model,
        select_valid_responses(
            read_table(spark, data_dir, "feed_responses"), INCIDENTS
        ),
    )
    change_kind = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == version, "kept")
        .otherwise("updated")
    )
    joined = live.staging(model).read().join(before, "service_request_id", "left")
    return joined.select(*model.columns, change_kind.alias("change_kind"))


def refresh_transit_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply newly fetched trip updates to the hourly fact table and return it with each group's previous update count.

    The history is read only if the fact table does not exist yet.
    """
    live = LiveTables(spark, root)
    if not live.transit_fact.exists():
        live.stage(STG_TRANSIT, read_raw(spark, data_dir, TRANSIT))
        live.refresh_transit_fact()
    join_keys = ["date_hour", "route_id"]
    before = live.transit_fact.read().select(
        *join_keys, F.col("stop_update_count").alias("previous_update_count")
    )
    live.stage(
        STG_TRANSIT,
        select_valid_responses(read_table(spark, data_dir, "feed_responses"), TRANSIT),
    )
    live.refresh_transit_fact()
    return null_safe_join(live.transit_fact.read(), before, join_keys, "left")


def recover_blocked_feeds(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the stored snapshots that fail staging, and rebuild every model from the remaining snapshots."""
    return recover(open_lake(spark, root, raw_dir=data_dir))


def compact_raw_logs(
    spark: SparkSession, root: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the small files in a lake's raw tables into a few files per date partition."""
    return compact_raw(reopen_lake(spark, root), file_bytes)


def _load_history(lake: Lake, data_dir: str) -> None:
    """Backfill the raw layer with any missing snapshots from the tables in ``data_dir``."""
    spark = lake.spark
    if Folder(spark, data_dir).uri != (lake.root / RAW).uri:
        run_concurrently(
            spark,
            lambda feed: lake.top_up(feed, read_raw(spark, data_dir, feed)),
            FEEDS,
        )
