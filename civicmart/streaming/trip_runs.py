"""Sessionize the reports of a recurring trip ID into separate runs.

Spark's streaming session windows require a watermark and drop reports that arrive too late. Reports
are persisted here instead, so late data of any age can still extend a run or merge two runs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.models.staging import trip_reports
from civicmart.operators.sequences import merge_intervals
from civicmart.sources.stored import DatedTable, KeyedTable, stored_day

# A run ends when the gap between consecutive reports exceeds this.
RUN_GAP = timedelta(minutes=30)


def trip_runs(reports: DataFrame) -> DataFrame:
    """Return one row per run, with its first and last report times and its report count."""
    intervals = reports.selectExpr(
        "trip_id",
        "recorded_at AS first_report",
        "recorded_at AS last_report",
        "1 AS reports",
    )
    aggregations = [F.sum("reports").alias("reports")]
    return merge_intervals(
        intervals, ["trip_id"], "first_report", "last_report", RUN_GAP, aggregations
    )


def update_trip_runs(
    reports: KeyedTable, runs: DatedTable, snapshots: DataFrame
) -> None:
    """Upsert reports from new snapshots and recompute the runs within ``RUN_GAP`` of a changed day.

    An affected run may have started days earlier, so reports are read for every day it spans. Other
    runs cannot have changed and are carried over as is.
    """
    reports.upsert(trip_reports(snapshots))
    if not runs.exists():
        runs.replace_days(trip_runs(reports.read()), sources=[reports])
        return
    stale_days = runs.days_behind(reports)
    if not stale_days:
        return
    is_affected = F.arrays_overlap(
        F.transform(_days_spanned(RUN_GAP), stored_day), F.lit(sorted(stale_days))
    )
    spanned_dates = (
        runs.read()
        .filter(is_affected)
        .select(F.explode(_days_spanned()).alias(runs.time_column))
    )
    days = stale_days | runs.days_of(spanned_dates)
    recomputed_runs = trip_runs(reports.read(days)).filter(is_affected)
    runs.replace_days(
        runs.read(days).filter(~is_affected).unionByName(recomputed_runs),
        days,
        [reports],
    )


def _days_spanned(margin: timedelta = timedelta(0)) -> Column:
    return F.sequence(
        F.to_date(F.col("first_report") - margin),
        F.to_date(F.col("last_report") + margin),
    )
