"""Union and join helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left or full equi-join, keeping one column per join key."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_keys), join_conditions, how
    )
    coalesced_keys = {
        key: F.coalesce(key, right_key) for key, right_key in right_keys.items()
    }
    return joined_df.withColumns(coalesced_keys).drop(*right_keys.values())


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's JSON size fits in ``max_bytes``. Larger ones are shuffled."""
    estimated_bytes = (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join rows to their per-group aggregates, tolerating skewed join keys.

    Spark would otherwise reuse the aggregate's partitioning, which prevents it from splitting skewed
    partitions. Materializing the aggregate makes both sides plain shuffles, so skew join handling applies.
    """
    return df.join(materialize(summary_df), list(join_keys))


def missing_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return source rows missing from the target, like ``EXCEPT ALL``. Other rows are shuffled only as hashes."""
    row_hash = F.sha2(
        F.to_json(F.struct(*source_df.columns), _MICROSECOND_TIMESTAMP_OPTIONS), 256
    ).alias("_digest")
    deltas_df = source_df.select(row_hash, F.lit(1).alias("n")).union(
        target_df.select(row_hash, F.lit(-1))
    )
    missing_counts_df = materialize(
        deltas_df.groupBy("_digest")
        .agg(F.sum("n").alias("_lacking"))
        .filter("_lacking > 0")
    )
    deduped_df = (
        source_df.select("*", row_hash)
        .join(broadcast_if_small(missing_counts_df), "_digest")
        .dropDuplicates(["_digest"])
    )
    return deduped_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_lacking"))
    ).select(*source_df.columns)
