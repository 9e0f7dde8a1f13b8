"""Recover the warehouse when stored payloads fail staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS
from civicmart.models.staging import STAGING_MODELS
from civicmart.operators.combine import union_labelled
from civicmart.plans.build import rebuild
from civicmart.quality.payloads import find_unparseable_snapshots
from civicmart.sources.inputs import RAW_COLUMNS
from civicmart.sources.lake import RAW, WAREHOUSE, Lake

QUARANTINE = "quarantined_snapshots"
QUARANTINE_KEYS = "quarantined_keys"


def recover(lake: Lake) -> DataFrame:
    """Quarantine snapshots with unparseable values and rebuild all models from the remaining snapshots.

    The raw tables are not modified. Invalid snapshots are copied in full to a quarantine table, with the
    first unparseable value as the ``reason``, and a view upstream of each staging model excludes them.
    Everything is recomputed from the raw tables, so reruns are idempotent, even after an interruption.

    Return counts of snapshots, quarantined snapshots and staged rows per feed and day.
    """
    raw = {feed.name: lake.read(RAW, feed.name) for feed in FEEDS}
    invalid = union_labelled(
        "feed",
        {feed.name: find_unparseable_snapshots(raw[feed.name], feed) for feed in FEEDS},
    )
    error = F.expr(
        "get(transform(findings, it -> concat('Unreadable ', it.field_path, ': ', it.value_text)), 0)"
    )
    reason = F.coalesce(error, F.lit("A measure is out of range")).alias("reason")
    quarantined = lake.publish_table(
        QUARANTINE, invalid.select("feed", *RAW_COLUMNS, reason)
    )
    # A keys-only table has a small size estimate, so Spark can broadcast it instead of shuffling the payloads.
    keys = quarantined.selectExpr(
        "feed", "ingested_at AS blocked_at", "xxhash64(raw_data) AS payload_hash"
    )
    lake.publish_table(QUARANTINE_KEYS, keys.distinct())
    for feed, model in STAGING_MODELS.items():
        view_sql = f"""
            SELECT * FROM {lake.name(RAW, feed.name)}
            ANTI JOIN {lake.name(WAREHOUSE, QUARANTINE_KEYS)}
                ON feed = '{feed.name}' AND blocked_at = ingested_at AND payload_hash = xxhash64(raw_data)
        """
        lake.publish_view(model.admitted_name, view_sql)

    built = rebuild(lake).require_success().models
    datasets = {
        "snapshots": union_labelled("feed", raw),
        "quarantined": quarantined,
        "staged_rows": union_labelled(
            "feed",
            {feed.name: built[model.name] for feed, model in STAGING_MODELS.items()},
        ),
    }
    return (
        union_labelled(
            "kind",
            {kind: df.select("feed", "ingested_at") for kind, df in datasets.items()},
        )
        .groupBy("feed", F.to_date("ingested_at").alias("ingest_date"))
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in datasets))
    )
