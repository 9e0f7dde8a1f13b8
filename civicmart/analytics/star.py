"""Join fact tables to their dimensions without dropping or duplicating fact rows.

No broadcast hints are used: the route and neighborhood dimensions grow with the data, so Spark chooses
the join strategy based on their size.
"""

from pyspark.sql import DataFrame


def join_transit_dimensions(
    fact: DataFrame, dim_date: DataFrame, dim_route: DataFrame
) -> DataFrame:
    """Join the hourly transit fact to the date and route dimensions."""
    hour_attributes = dim_date.select(
        "date_hour", "day_of_week", "is_weekend", "is_rush_hour"
    )
    route_attributes = dim_route.selectExpr(
        "route_id", "first_seen AS route_first_seen", "last_seen AS route_last_seen"
    )
    return join_dimension(
        join_dimension(fact, hour_attributes, "date_hour"), route_attributes, "route_id"
    )


def join_incident_dimensions(
    fact: DataFrame, dim_date: DataFrame, dim_neighborhood: DataFrame
) -> DataFrame:
    """Join the daily incident fact to the date and neighborhood dimensions."""
    date_attributes = dim_date.select("date", "day_of_week", "is_weekend").distinct()
    neighborhood_attributes = dim_neighborhood.withColumnRenamed(
        "incident_count", "neighborhood_incident_count"
    )
    return join_dimension(
        join_dimension(fact, date_attributes, "date"),
        neighborhood_attributes,
        "neighborhood",
    )


def join_dimension(fact: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Left join a dimension that is unique on ``join_key``, appending its attributes after the fact columns."""
    attributes = [name for name in dimension.columns if name != join_key]
    return fact.join(dimension, join_key, "left").select(*fact.columns, *attributes)
