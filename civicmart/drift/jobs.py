"""Jobs that detect and repair schema drift in the raw tables in ``data_dir``.

The documented schema is read from the ``expected_fields`` table in ``expected_dir`` (default: ``data_dir``).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from civicmart.drift import fields, renames, restage, self_repair
from civicmart.feeds import INCIDENTS, TRANSIT
from civicmart.models.versions import TransitKeys
from civicmart.sources.inputs import read_all_raw, read_raw, read_table
from civicmart.sources.lake import open_lake


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and JSON type observed in each feed, with first and last seen times."""
    return fields.build_field_inventory(read_all_raw(spark, data_dir))


def schema_drift_report(
    spark: SparkSession, data_dir: str, expected_dir: str | None = None
) -> DataFrame:
    """Report added fields, missing fields and type changes by feed and day."""
    expected_fields = read_table(spark, expected_dir or data_dir, "expected_fields")
    return fields.build_drift_report(read_all_raw(spark, data_dir), expected_fields)


def suggest_field_renames(
    spark: SparkSession, data_dir: str, expected_dir: str | None = None
) -> DataFrame:
    """Suggest which documented incident field each unknown key replaces, based on value overlap."""
    expected_fields = read_table(spark, expected_dir or data_dir, "expected_fields")
    return renames.suggest_renames(
        read_raw(spark, data_dir, INCIDENTS), expected_fields
    )


def repair_transit_key_style(
    spark: SparkSession,
    data_dir: str,
    other_keys: TransitKeys = restage.SNAKE_CASE_KEYS,
) -> DataFrame:
    """Recover the stop updates that staging drops when the transit feed switches to alternate key names."""
    return restage.restage_transit(read_raw(spark, data_dir, TRANSIT), other_keys)


def repair_incident_renames(
    spark: SparkSession,
    data_dir: str,
    other_keys: Mapping[str, str] = restage.INCIDENT_RENAMES,
) -> DataFrame:
    """Restage the service requests, filling nulls caused by renamed keys."""
    return restage.restage_incidents(read_raw(spark, data_dir, INCIDENTS), other_keys)


def agent_drift_repair(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    expected_dir: str | None = None,
) -> DataFrame:
    """Detect unexpected drift, derive and validate a fix, apply it to staging and rebuild the warehouse."""
    lake = open_lake(spark, root, raw_dir=data_dir)
    return self_repair.repair_drift(
        lake, read_table(spark, expected_dir or data_dir, "expected_fields")
    )
