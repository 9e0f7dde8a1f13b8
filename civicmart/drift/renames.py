"""Suggest mappings from unknown service request keys to the documented keys they replaced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.drift.fields import get_documented_paths
from civicmart.feeds import INCIDENTS
from civicmart.functions import json_sql
from civicmart.operators.ranking import most_frequent
from civicmart.session import materialize

MIN_OVERLAP = 0.5


def suggest_renames(
    raw_incidents: DataFrame,
    expected_fields: DataFrame,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Suggest the documented key with the highest value overlap for each unknown key.

    A renamed key never co-occurs with its old name, so any documented key that appears in the same
    record as the unknown key is excluded. Only keys with string values are considered.
    """
    documented_keys = [
        path.removeprefix("[].")
        for path in get_documented_paths(expected_fields, INCIDENTS)
        if path.startswith("[].")
    ]
    is_documented = F.col("key").isin(documented_keys)
    cooccurring_keys = F.when(
        ~is_documented,
        F.array_intersect(F.lit(documented_keys).cast("array<string>"), "record_keys"),
    )
    entries = _extract_string_entries(raw_incidents).select(
        "key", "value", cooccurring_keys.alias("companions")
    )
    entries = materialize(entries.distinct())

    unknown_entries = entries.filter(~is_documented).withColumnRenamed("key", "new_key")
    unknown_values = unknown_entries.select("new_key", "value").distinct()
    excluded_pairs = unknown_entries.select(
        "new_key", F.explode("companions").alias("key")
    ).distinct()
    # Entries are deduplicated, so even a frequent value joins to at most one row per documented key.
    best_matches = (
        unknown_values.join(entries.filter(is_documented), "value")
        .groupBy("new_key", "key")
        .count()
        .join(excluded_pairs, ["new_key", "key"], "left_anti")
        .groupBy("new_key")
        .agg(
            most_frequent("key", "count").alias("key"),
            F.max("count").alias("shared_values"),
        )
    )
    overlap = F.col("shared_values") / F.col("distinct_values")
    return (
        unknown_values.groupBy("new_key")
        .agg(F.count("*").alias("distinct_values"))
        .join(best_matches, "new_key", "left")
        .select(
            "new_key",
            "distinct_values",
            F.when(overlap >= min_overlap, F.col("key")).alias("suggested_key"),
            F.when(overlap >= min_overlap, overlap).alias("overlap"),
        )
    )


def _extract_string_entries(raw_incidents: DataFrame) -> DataFrame:
    """Return one row per record and string-valued key, with all such keys of the record in ``record_keys``.

    Values are parsed as variants, which preserve their JSON type, so numbers are not mistaken for strings.
    """
    records = raw_incidents.selectExpr(
        f"explode({json_sql.read('raw_data', [json_sql.TEXT])}) AS record"
    )
    members = F.expr(json_sql.members("record", "map<string, variant>"))
    string_members = F.map_filter(
        members, lambda _, value: F.schema_of_variant(value) == "STRING"
    )
    # Use explode_outer: with explode, Spark would infer a filter on the map and evaluate the map twice.
    return (
        records.select(string_members.alias("strings"))
        .select(F.map_keys("strings").alias("record_keys"), F.explode_outer("strings"))
        .filter("key IS NOT NULL")
        .withColumn("value", F.col("value").cast("string"))
        .withColumns(
            {column: F.expr(json_sql.scalar(column)) for column in ("key", "value")}
        )
    )
