"""Validate the published warehouse to detect corrupt or stale tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS
from civicmart.models.staging import STAGING_MODELS
from civicmart.models.warehouse import TABLES_BY_FEED, dim_date
from civicmart.operators.combine import union_all, union_labelled
from civicmart.quality.assertions import (
    ASSERTIONS,
    GRAINS,
    check_star_keys,
    evaluate_assertions,
)

# Floating-point sums vary slightly with the order in which tasks aggregate them.
RELATIVE_TOLERANCE = 1e-9


def check_published(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run all column assertions, star schema key checks (``star``) and freshness checks (``current``).

    ``models`` holds all nine published models. A table is current if it matches a rebuild from staging.
    """
    expected = {"dim_date": dim_date(models["dim_date"].sparkSession)}
    for feed in FEEDS:
        expected |= {
            name: build(models[STAGING_MODELS[feed].name])
            for name, build in TABLES_BY_FEED[feed].items()
        }
    mismatch_counts = {
        name: find_mismatched_keys(
            models[name], df, GRAINS.get(name) or list(ASSERTIONS[name])
        )
        .groupBy()
        .count()
        for name, df in expected.items()
    }
    checks = [
        evaluate_assertions(models).drop("passed"),
        check_star_keys(models).selectExpr(
            "fact AS model",
            "check_name AS column_name",
            "'star' AS rule",
            "failing_rows AS failures",
        ),
        union_labelled("model", mismatch_counts).selectExpr(
            "model", "'*' AS column_name", "'current' AS rule", "count AS failures"
        ),
    ]
    row_counts = union_labelled(
        "model", {name: df.groupBy().count() for name, df in models.items()}
    )
    return (
        union_all(checks)
        .join(row_counts, "model")
        .selectExpr(
            "model",
            "column_name",
            "rule",
            "count AS checked_rows",
            "failures",
            "failures = 0 AS passed",
        )
    )


def find_mismatched_keys(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys whose rows are missing, extra, duplicated or different in ``actual``. Comparison is null-safe."""
    sides = {"stored": actual.select(*expected.columns), "wanted": expected}
    row_structs = (
        F.max(F.when(F.col("side") == side, F.struct(*expected.columns))).alias(side)
        for side in sides
    )
    paired = (
        union_labelled("side", sides)
        .groupBy(*keys)
        .agg(F.count("*").alias("rows"), *row_structs)
    )
    is_match = F.expr("rows = 2 AND stored IS NOT NULL AND wanted IS NOT NULL")
    for name, dtype in expected.dtypes:
        is_match &= _same(F.col("stored")[name], F.col("wanted")[name], dtype)
    return paired.filter(~is_match).select(*keys)


def _same(left: Column, right: Column, dtype: str) -> Column:
    if dtype != "double":
        return left.eqNullSafe(right)
    is_close = F.abs(left - right) < RELATIVE_TOLERANCE * F.greatest(
        F.abs(left), F.abs(right)
    )
    return left.eqNullSafe(right) | is_close.eqNullSafe(True)
