"""Declarative column assertions and key integrity checks for the star schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.operators.combine import union_labelled

NOT_NULL, UNIQUE = "not_null", "unique"
PRIMARY_KEY = (NOT_NULL, UNIQUE)
REQUIRED = (NOT_NULL,)

Rules = Mapping[str, Sequence[str]]

# Rules per model and column. Many are not enforced by the model and exist to detect bad input.
ASSERTIONS: Mapping[str, Rules] = {
    "stg_weather": {"recorded_at": REQUIRED, "temperature_c": REQUIRED},
    "stg_transit": {"trip_id": REQUIRED, "route_id": REQUIRED, "stop_id": REQUIRED},
    "stg_incidents": {
        "service_request_id": PRIMARY_KEY,
        "requested_datetime": REQUIRED,
        "status": REQUIRED,
    },
    "dim_date": {"date_hour": PRIMARY_KEY},
    "dim_route": {"route_id": PRIMARY_KEY},
    "dim_stop": {"stop_id": PRIMARY_KEY},
    "dim_neighborhood": {"neighborhood": PRIMARY_KEY},
    "fact_transit_performance": {"date_hour": REQUIRED, "route_id": REQUIRED},
    "fact_incident_trends": {
        "date": REQUIRED,
        "neighborhood": REQUIRED,
        "service_name": REQUIRED,
    },
}

# The grain of each fact table and the dimension referenced by each foreign key.
GRAINS = {
    "fact_transit_performance": ("date_hour", "route_id"),
    "fact_incident_trends": ("date", "neighborhood", "service_name"),
}
FOREIGN_KEYS = {
    "fact_transit_performance": {"date_hour": "dim_date", "route_id": "dim_route"},
    "fact_incident_trends": {"date": "dim_date", "neighborhood": "dim_neighborhood"},
}


def rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the null column named in ``column_name``."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(column), column) for column in columns))
    )
    invalid_rows = df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
    return invalid_rows.select(F.explode(null_columns).alias("column_name"), "*")


def check_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Count ``failures`` per ``column_name`` and ``rule`` in a single pass.

    ``not_null`` counts rows with a null; ``unique`` counts distinct non-null values that are duplicated.
    """
    checks = [(column, rule) for column in rules for rule in rules[column]]
    if unknown := {rule for _, rule in checks} - {NOT_NULL, UNIQUE}:
        raise ValueError(f"Unknown rules: {sorted(unknown)}")
    unique_keys = [column for column, rule in checks if rule == UNIQUE]
    grouped = (
        df.groupingSets([[column] for column in unique_keys], *unique_keys)
        if unique_keys
        else df.groupBy()
    )
    counts = grouped.agg(
        F.expr("count(*) AS copies"),
        *(F.expr(f"count({name}) AS with_{name}") for name in rules),
    )
    # Each unique column adds a grouping set that counts every null again, so divide by the number of sets.
    templates = {
        NOT_NULL: f"zeroifnull(sum(copies - with_{{0}})) div {len(unique_keys) or 1}",
        UNIQUE: "count_if({0} IS NOT NULL AND copies > 1)",
    }
    structs = ", ".join(
        f"struct('{column}', '{rule}', {templates[rule].format(column)})"
        for column, rule in checks
    )
    return counts.selectExpr(
        f"inline(array({structs})) AS (column_name, rule, failures)"
    )


def evaluate_assertions(
    models: Mapping[str, DataFrame], assertions: Mapping[str, Rules] = ASSERTIONS
) -> DataFrame:
    """Return one row per ``model`` and assertion, with its ``failures`` count and ``passed`` flag."""
    report = union_labelled(
        "model",
        {
            model: check_rules(models[model], rules)
            for model, rules in assertions.items()
        },
    )
    return report.withColumn("passed", F.col("failures") == 0)


def check_star_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and values with orphan foreign keys or duplicate grain keys, per fact table and check."""

    def check_fact(fact: str) -> DataFrame:
        checks = {
            key: _flag_orphan_keys(models[fact], models[dim], key)
            for key, dim in FOREIGN_KEYS[fact].items()
        }
        checks["grain"] = (
            models[fact]
            .groupBy(*GRAINS[fact])
            .count()
            .withColumn("fails", F.col("count") > 1)
        )
        return union_labelled(
            "check_name", {name: _summarize_failures(df) for name, df in checks.items()}
        )

    return union_labelled("fact", {fact: check_fact(fact) for fact in GRAINS})


def _flag_orphan_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Count fact rows per key and flag keys missing from the dimension. Null keys are not orphans."""
    dimension_keys = dimension.select(key, F.lit(True).alias("known")).distinct()
    key_counts = fact.groupBy(key).count().join(dimension_keys, key, "left")
    return key_counts.withColumn("fails", F.isnotnull(key) & F.isnull("known"))


def _summarize_failures(key_counts: DataFrame) -> DataFrame:
    return key_counts.agg(
        F.zeroifnull(F.sum("count")).alias("checked_rows"),
        F.zeroifnull(F.sum(F.when(F.col("fails"), F.col("count")))).alias(
            "failing_rows"
        ),
        F.count_if("fails").alias("failing_values"),
    )
