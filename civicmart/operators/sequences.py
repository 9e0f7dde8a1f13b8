"""Operators over ordered rows: time spines, global row numbering, interval merging and state periods."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from civicmart.functions.times import (
    truncate_to_hour,
    to_micros,
    micros_between,
    slot_number,
)
from civicmart.session import materialize

# A block is 2**16 consecutive ids, and a region 2**24 consecutive blocks.
_BLOCK_BITS, _REGION_BITS = 16, 24


def time_spine(
    spark: SparkSession, start: datetime, end: datetime, step: timedelta, name: str
) -> DataFrame:
    """Return one row per ``step`` from ``start`` to ``end``, inclusive."""
    steps = spark.range(max((end - start) // step + 1, 0))
    timestamp = F.timestamp_micros(
        F.unix_micros(F.lit(start)) + F.col("id") * to_micros(step)
    )
    return steps.select(timestamp.alias(name))


def first_by_id(df: DataFrame, id_column: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest unique 64-bit ids.

    A plain top-n would send up to ``n`` whole rows from every task to a single one. Counting the ids
    per block first gives an upper bound on the id that keeps at most one block of extra rows.
    """
    block_counts = (
        df.groupBy(_block_id(id_column).alias("block"))
        .count()
        .orderBy("block")
        .limit(n)
    )
    remaining = n
    for block, count in block_counts.collect():
        remaining -= count
        if remaining <= 0:
            df = df.filter(F.col(id_column) <= ((block + 1) << _BLOCK_BITS) - 1)
            break
    return df.orderBy(id_column).limit(n)


def with_row_index(df: DataFrame, id_column: str, name: str = "position") -> DataFrame:
    """Add a zero-based row index ordered by a unique 64-bit id, without a single-partition sort.

    Rows are ranked within their block and offset by the row count of all preceding blocks. The offsets
    are computed the same way per region, so every window is bounded regardless of the id distribution.
    No sampling is involved, so the index is deterministic across task retries.
    """
    with_block = df.withColumn("_block", _block_id(id_column))
    blocks = materialize(
        with_block.groupBy("_block")
        .count()
        .withColumn("_region", F.shiftright("_block", _REGION_BITS))
    )
    region_offsets = (
        blocks.groupBy("_region")
        .agg(F.sum("count").alias("count"))
        .select(
            "_region", _count_before(Window.orderBy("_region")).alias("_before_region")
        )
    )
    offset_in_region = _count_before(Window.partitionBy("_region").orderBy("_block"))
    block_offsets = blocks.join(region_offsets, "_region").select(
        "_block", (F.col("_before_region") + offset_in_region).alias("_before_block")
    )
    offset_in_block = (
        F.row_number().over(Window.partitionBy("_block").orderBy(id_column)) - 1
    )
    row_index = (F.col("_before_block") + offset_in_block).alias(name)
    return with_block.join(block_offsets, "_block").select(*df.columns, row_index)


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    max_gap: timedelta,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's time intervals that are at most ``max_gap`` apart.

    Intervals that start in the same ``max_gap``-long slot always merge, so they are pre-aggregated
    before the shuffle. The window then sees one row per slot, however many rows the key has.
    ``extra_aggs`` run in both aggregations, so each must be a sum, min or max aliased to its input column.
    """
    aggs = [
        F.min(start_column).alias(start_column),
        F.max(end_column).alias(end_column),
        *extra_aggs,
    ]
    slots = df.groupBy(*keys, slot_number(start_column, max_gap)).agg(*aggs)
    window = Window.partitionBy(*keys).orderBy(start_column)
    previous_max_end = F.max(end_column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn(
            "_breaks",
            micros_between(previous_max_end, start_column) > to_micros(max_gap),
        )
        .withColumn("_interval", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_interval")
        .agg(*aggs)
        .drop("_interval")
    )


def state_periods(
    df: DataFrame, key: str, time: str, state: Sequence[str]
) -> DataFrame:
    """Collapse observations, at most one per key and time, into SCD Type 2 periods of unchanged ``state``.

    Each period has a one-based ``period_number``, ``valid_from``, and ``valid_to``, which is null for a
    key's last period. Changes are detected within each hour, then one summary row per hour propagates
    the state and numbering across hours, so no task ever holds all observations of a key.
    """
    in_hour = Window.partitionBy(key, "_hour").orderBy("valid_from")
    observations = df.select(
        key,
        truncate_to_hour(time).alias("_hour"),
        F.col(time).alias("valid_from"),
        F.struct(*state).alias("_state"),
    )
    changes = materialize(
        observations.withColumn(
            "_same", F.lag("_state").over(in_hour).eqNullSafe(F.col("_state"))
        )
        .filter("NOT _same")
        .withColumns(
            {
                "_number": F.row_number().over(in_hour),
                "_next": F.lead("valid_from").over(in_hour),
            }
        )
    )
    is_first = F.col("_number") == 1
    hourly = changes.groupBy(key, "_hour").agg(
        F.count("*").alias("_changes"),
        F.max(F.when(is_first, F.struct("_state", "valid_from", "_next"))).alias(
            "_first"
        ),
        F.max(F.when(F.isnull("_next"), F.col("_state"))).alias("_last_state"),
    )
    # A period continues across hours if an hour's first state equals the previous hour's last state.
    by_hour = Window.partitionBy(key).orderBy("_hour")
    later_hours = (
        Window.partitionBy(key)
        .orderBy(F.desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hour_boundaries = (
        hourly.withColumn(
            "_continues",
            F.lag("_last_state").over(by_hour).eqNullSafe(F.col("_first._state")),
        )
        .withColumn(
            "_first_start", F.expr("IF(_continues, _first._next, _first.valid_from)")
        )
        .select(
            key,
            "_hour",
            "_continues",
            (
                F.sum(F.expr("_changes - int(_continues)")).over(by_hour)
                - F.col("_changes")
            ).alias("_offset"),
            F.min("_first_start").over(later_hours).alias("_later_start"),
        )
    )
    period_starts = changes.join(hour_boundaries, [key, "_hour"]).filter(
        ~(is_first & F.col("_continues"))
    )
    return period_starts.select(
        key,
        (F.col("_offset") + F.col("_number")).alias("period_number"),
        "_state.*",
        "valid_from",
        F.coalesce("_next", "_later_start").alias("valid_to"),
    )


def _block_id(id_column: str) -> Column:
    return F.shiftright(F.col(id_column).cast("long"), _BLOCK_BITS)


def _count_before(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - F.col("count")
