"""Reports on the service requests in the ingested snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.measures import is_closed
from civicmart.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    truncate_to_week,
)
from civicmart.functions.typed_sql import second_time
from civicmart.models.staging import STG_INCIDENTS
from civicmart.models.warehouse import fact_incident_trends
from civicmart.operators.combine import null_safe_join
from civicmart.operators.ranking import latest_per_key, top_per_group
from civicmart.operators.sequences import state_periods
from civicmart.session import materialize


def build_status_history(raw_incidents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each request's status and responsible agency, with no gaps or overlaps."""
    versions = STG_INCIDENTS.versions(raw_incidents)
    deduplicated = latest_per_key(
        versions, [*STG_INCIDENTS.keys, "ingested_at"], STG_INCIDENTS.version_order
    )
    return state_periods(
        deduplicated,
        "service_request_id",
        "ingested_at",
        ["status", "agency_responsible"],
    )


def build_trends_with_resolution(raw_incidents: DataFrame) -> DataFrame:
    """Build the daily incident fact with ``avg_resolution_hours`` derived from the snapshot history.

    The resolution timestamp is the earliest update time among a request's closed versions, so later
    edits do not increase the resolution time. Requests that are open again have no resolution time.
    """
    versions = STG_INCIDENTS.versions(
        raw_incidents, extra_fields={"updated_at": ("updated_datetime", second_time)}
    )
    # The max struct in version order is the staged row, so one aggregation yields both it and the close time.
    requests = versions.groupBy(*STG_INCIDENTS.keys).agg(
        F.max(F.struct(*STG_INCIDENTS.version_order)).alias("staged"),
        F.min(F.when(is_closed(), F.col("updated_at"))).alias("closed_at"),
    )
    resolution_hours = micros_between("requested_datetime", "closed_at") / (
        3600 * MICROS_PER_SECOND
    )
    return fact_incident_trends(
        requests.select("staged.*", "closed_at"),
        F.when(is_closed() & (resolution_hours >= 0), resolution_hours),
    )


def find_restatements(raw_incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Return the daily fact groups whose total or closed count has changed since ``as_of``.

    The current state is built by merging later snapshots into the as-of state, so each snapshot is parsed once.
    """
    keys = ["date", "neighborhood", "service_name"]
    ingested_by_cutoff = F.col("ingested_at") <= F.lit(as_of)
    as_of_state = materialize(
        STG_INCIDENTS.build(raw_incidents.filter(ingested_by_cutoff))
    )
    later_versions = STG_INCIDENTS.versions(
        raw_incidents.filter(~ingested_by_cutoff)
    ).select(*as_of_state.columns)

    def aggregate_counts(incidents: DataFrame, suffix: str) -> DataFrame:
        fact = fact_incident_trends(incidents)
        return fact.selectExpr(
            *keys,
            f"incident_count AS count_{suffix}",
            f"closed_count AS closed_{suffix}",
        )

    return (
        null_safe_join(
            aggregate_counts(as_of_state, "then"),
            aggregate_counts(
                STG_INCIDENTS.latest(as_of_state.union(later_versions)), "now"
            ),
            keys,
            "full",
        )
        .fillna(0)
        .filter("count_then != count_now OR closed_then != closed_now")
        .select(*keys, "count_then", "count_now", "closed_then", "closed_now")
    )


def build_weekly_rollup(fact: DataFrame) -> DataFrame:
    """Roll up the daily fact by week, with subtotals. ``grain`` distinguishes subtotal nulls from null keys."""
    # grouping_id has one bit set for each rolled-up column.
    grain = F.lit(["service", "neighborhood", "week", "total"])[
        F.bit_count(F.grouping_id())
    ]
    count_columns = ("incident_count", "open_count", "closed_count")
    keys = ["week_start", "neighborhood", "service_name"]
    return (
        fact.withColumn("week_start", truncate_to_week("date"))
        .rollup(*keys)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in count_columns))
        .select("grain", *keys, *count_columns)
    )


def get_top_services(incidents: DataFrame, n: int = 3) -> DataFrame:
    """Return each neighborhood's ``n`` most requested services, with their local and citywide shares."""
    counts = materialize(
        incidents.filter("neighborhood IS NOT NULL AND service_name IS NOT NULL")
        .groupBy("neighborhood", "service_name")
        .agg(F.count("*").alias("incident_count"))
    )
    request_count = F.sum("incident_count")
    city_total = counts.agg(request_count).first()[0]
    city_shares = counts.groupBy("service_name").agg(
        (request_count / F.lit(city_total)).alias("city_share")
    )
    local_total = request_count.over(Window.partitionBy("neighborhood"))
    local_shares = counts.withColumn(
        "local_share", F.col("incident_count") / local_total
    )
    top_services = top_per_group(
        local_shares, ["neighborhood"], [F.desc("incident_count"), "service_name"], n
    )
    return top_services.join(city_shares, "service_name").select(
        "neighborhood",
        "place",
        "service_name",
        "incident_count",
        "local_share",
        "city_share",
    )
