"""Daily demand per neighborhood, from the provider's full list of service requests.

Requests are pre-aggregated by day, so each neighborhood's window partition has one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.measures import is_closed


def filter_requests_with_neighborhood_and_date(requests: DataFrame) -> DataFrame:
    """Keep requests with a neighborhood and request time, and add ``neighborhood`` and ``date`` columns."""
    valid_requests = requests.filter(
        "neighborhoods_sffind_boundaries IS NOT NULL AND requested_datetime IS NOT NULL"
    )
    return valid_requests.withColumns(
        {
            "neighborhood": F.col("neighborhoods_sffind_boundaries"),
            "date": F.to_date("requested_datetime"),
        }
    )


def count_daily_requests(requests: DataFrame) -> DataFrame:
    """Return the ``incident_count`` per neighborhood and date. Days without requests are omitted."""
    return (
        filter_requests_with_neighborhood_and_date(requests)
        .groupBy("neighborhood", "date")
        .agg(F.count("*").alias("incident_count"))
    )


def compute_daily_backlog(requests: DataFrame) -> DataFrame:
    """Count opened, closed and outstanding requests per neighborhood and day, including days with no activity."""
    closed_on = F.when(
        is_closed("status_description"),
        F.greatest("date", F.to_date("updated_datetime")),
    )
    interval_counts = (
        filter_requests_with_neighborhood_and_date(requests)
        .groupBy("neighborhood", "date", closed_on.alias("closed_on"))
        .count()
    )
    events = interval_counts.selectExpr(
        "neighborhood",
        "stack(2, date, count, 0L, closed_on, 0L, count) AS (day, opened, closed)",
    )
    active_days = (
        events.filter("day IS NOT NULL")
        .groupBy("neighborhood", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    neighborhood_window = Window.partitionBy("neighborhood").orderBy("day")
    running_backlog = active_days.withColumns(
        {
            "backlog": F.sum(F.col("opened") - F.col("closed")).over(
                neighborhood_window
            ),
            "holds_until": F.coalesce(
                F.date_sub(F.lead("day").over(neighborhood_window), 1), "day"
            ),
        }
    )
    return running_backlog.withColumn(
        "date", F.explode(F.sequence("day", "holds_until"))
    ).selectExpr(
        "neighborhood",
        "date",
        "IF(date = day, opened, 0) AS opened",
        "IF(date = day, closed, 0) AS closed",
        "backlog",
    )


def detect_spikes(
    requests: DataFrame, baseline_days: int = 28, factor: int = 3, min_requests: int = 3
) -> DataFrame:
    """Find days whose request count exceeds ``factor`` times the neighborhood's mean over the prior ``baseline_days``.

    A day is evaluated only if it has a full baseline period of history and at least ``min_requests`` requests.
    """
    neighborhood_window = Window.partitionBy("neighborhood").orderBy("day")
    daily_counts = count_daily_requests(requests).withColumn("day", F.unix_date("date"))
    return (
        daily_counts.withColumns(
            {
                "before": F.zeroifnull(
                    F.sum("incident_count").over(
                        neighborhood_window.rangeBetween(-baseline_days, -1)
                    )
                ),
                "first_day": F.min("day").over(neighborhood_window),
            }
        )
        .filter(F.col("day") - F.col("first_day") >= baseline_days)
        .filter(F.col("incident_count") >= min_requests)
        .filter(F.col("incident_count") * baseline_days > factor * F.col("before"))
        .select(
            "neighborhood",
            "date",
            "incident_count",
            (F.col("before") / baseline_days).alias("baseline"),
        )
    )
