"""Run ad hoc SQL queries over the layers of a lake."""

import re
from contextlib import ExitStack

from pyspark.sql import DataFrame

from civicmart.feeds import FEEDS, Feed
from civicmart.plans.build import get_model_layer, get_feed_models, rebuild
from civicmart.session import temporary_view
from civicmart.sources.inputs import raw_name
from civicmart.sources.lake import RAW, WAREHOUSE, Lake

# Maps each short name that a query may use to its layer and relation.
RELATIONS_BY_SHORT_NAME = {
    **{raw_name(feed): (RAW, feed.name) for feed in FEEDS},
    **{
        model: (get_model_layer(model), model)
        for feed in FEEDS
        for model in get_feed_models(feed)
    },
    "dim_date": (WAREHOUSE, "dim_date"),
}

ROUTE_COVERAGE_QUERY = """
    SELECT route_id,
           first_seen,
           coalesce(primary_stops, 0) AS primary_stops,
           coalesce(served_stops, 0) AS served_stops,
           worst_delay_seconds
    FROM dim_route
    LEFT JOIN (SELECT route_id, count(*) AS primary_stops FROM dim_stop GROUP BY route_id) USING (route_id)
    LEFT JOIN (
        SELECT route_id, count(DISTINCT stop_id) AS served_stops FROM stg_transit GROUP BY route_id
    ) USING (route_id)
    LEFT JOIN (
        SELECT route_id, max(max_delay_seconds) AS worst_delay_seconds
        FROM fact_transit_performance
        GROUP BY route_id
    ) USING (route_id)
"""


def find_referenced_relations(query: str) -> set[str]:
    """Return the short names of the relations a query references, with or without a layer qualifier."""
    return RELATIONS_BY_SHORT_NAME.keys() & re.findall(
        r"\w+", query.lower().replace(f"{RAW}.", f"{RAW}_")
    )


def find_referenced_feeds(query: str) -> list[Feed]:
    """Return the feeds whose raw table or models a query references."""
    return [
        feed
        for feed in FEEDS
        if find_referenced_relations(query) & {raw_name(feed), *get_feed_models(feed)}
    ]


def answer(lake: Lake, query: str) -> DataFrame:
    """Run a query that references raw tables and models by their short names, such as ``dim_stop``.

    Unpublished models are built first. The names are bound as CTEs in a WITH clause around the query,
    which leaves no session state behind and turns any statement that would modify data into a syntax
    error.
    """
    relations = {
        name: lake.name(*RELATIONS_BY_SHORT_NAME[name])
        for name in find_referenced_relations(query)
    }
    missing = {
        name for name in relations if not lake.has(*RELATIONS_BY_SHORT_NAME[name])
    }
    feeds_to_build = [
        feed for feed in FEEDS if missing.intersection(get_feed_models(feed))
    ]
    built_models = (
        rebuild(lake, feeds_to_build, calendar="dim_date" in missing)
        .require_success()
        .models
    )
    with ExitStack() as stack:
        # Reuse the results just built so that views are not recomputed from the raw payloads.
        for name in relations.keys() & built_models.keys():
            relations[name] = stack.enter_context(temporary_view(built_models[name]))
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {relation})"
            for name, relation in relations.items()
        )
        return lake.spark.sql(
            f"{'WITH' if ctes else ''} {ctes} (\n{query.strip().rstrip(';')}\n)"
        )
