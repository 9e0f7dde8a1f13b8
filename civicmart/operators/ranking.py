"""Operators that select the top-ranked rows per group.

Spark applies a rank limit both before and after the shuffle, so even a skewed group that holds a
third of the table shuffles only its top rows from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def version_rank_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    """Return SQL that ranks rows within each key by the ``order`` columns, descending with nulls last."""
    order_clause = ", ".join(f"{column} DESC NULLS LAST" for column in order)
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause})"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the whole row with the greatest ``order``. Key comparison is null-safe.

    ``order`` holds column names or SQL expressions. Include every non-key column to make the result
    deterministic regardless of partitioning, row order or duplicates.
    """
    ranked = df.withColumn("_rank", F.expr(version_rank_sql(keys, order)))
    return ranked.filter("_rank = 1").drop("_rank")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1 in a new column ``place``."""
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("long")
    )


def most_frequent(
    value_column: str, count_column: str, window: WindowSpec | None = None
) -> Column:
    """Return the non-null mode of pre-counted rows, breaking ties by the smallest value."""
    sort_key = F.struct(
        (-F.col(count_column)).alias("rank"), F.col(value_column).alias("value")
    )
    mode = F.min(F.when(F.col(value_column).isNotNull(), sort_key))
    return (mode if window is None else mode.over(window))["value"]
