"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from contextlib import ExitStack

import pytest

from civicmart.analytics import jobs as analytics
from civicmart.analytics.arrivals import compute_prediction_error
from civicmart.analytics.places import group_duplicate_requests
from civicmart.feeds import TRANSIT
from civicmart.ingest.landing import select_valid_responses
from civicmart.models.staging import STAGING_MODELS, STG_WEATHER
from civicmart.operators import graph
from civicmart.quality import jobs as quality
from civicmart.session import materialize, setting
from civicmart.sources.inputs import read_table


@pytest.fixture
def final_plan(spark, capsys):
    """Return a helper that captures the executed plan. Auto-broadcast is disabled because test tables are small."""

    def run_and_explain(df):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def count_payload_scans(plan):
    return len(re.findall(r"FileScan parquet \S*\[[^\]]*raw_data", plan))


@pytest.mark.parametrize("model", STAGING_MODELS.values(), ids=lambda model: model.name)
def test_staging_parses_once_and_applies_group_limit_before_each_shuffle(
    spark, messy_dir, final_plan, model
):
    """Deduplication takes one shuffle. Weather first ranks whole snapshots, which adds a second, small shuffle."""
    plan = final_plan(model.load(spark, messy_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert plan.count("Exchange") == (2 if model is STG_WEATHER else 1)
    assert all(
        re.search(r"WindowGroupLimit .* Partial", stage)
        for stage in plan.split("Exchange")[1:]
    )
    assert "Python" not in plan


def test_landing_avoids_shuffle_and_pushes_down_feed_filter(
    spark, messy_dir, final_plan
):
    plan = final_plan(
        select_valid_responses(read_table(spark, messy_dir, "feed_responses"), TRANSIT)
    )
    assert "Exchange" not in plan
    assert "EqualTo(feed,transit)" in plan


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (quality.poll_gaps, 0),
        (quality.staging_row_accounting, 3),
        (quality.transit_report_lateness, 1),
        (quality.dimension_spelling_variants, 2),
        (analytics.transit_star_lookup, 1),
        (analytics.incident_star_lookup, 1),
        (analytics.worst_stops_per_route, 1),
        (analytics.segment_delay_gain, 1),
        (analytics.incident_resolution_hours, 1),
        (analytics.nearest_neighborhood, 1),
        (analytics.transit_forecast_as_of, 2),
        (analytics.city_hourly_overview, 3),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_jobs_parse_each_feed_at_most_once_and_avoid_cartesian_joins(
    spark, messy_dir, final_plan, job, feeds
):
    plan = final_plan(job(spark, messy_dir))
    assert count_payload_scans(plan) <= feeds
    assert sum("from_json" in line for line in plan.splitlines()) <= feeds
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


@pytest.fixture
def skew_shows(spark):
    """Lower the AQE skew join thresholds so that test-sized data triggers skew handling."""
    with ExitStack() as stack:
        for name in (
            "skewJoin.skewedPartitionThresholdInBytes",
            "advisoryPartitionSizeInBytes",
        ):
            stack.enter_context(setting(spark, f"spark.sql.adaptive.{name}", "4k"))
        stack.enter_context(
            setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")
        )
        yield


def test_prediction_error_uses_skew_join_for_hot_key(spark, final_plan, skew_shows):
    predictions = spark.range(20_000).selectExpr(
        "IF(id % 10 = 0, string(id), 'heavy') AS trip_id",
        *(f"'x' AS {name}" for name in ("start_date", "route_id", "stop_id")),
        *(
            f"1L AS {name}"
            for name in ("stop_sequence", "direction_id", "arrival_delay_seconds")
        ),
        *(
            f"timestamp_seconds(id) AS {name}"
            for name in ("arrival_at", "recorded_at", "ingested_at")
        ),
    )
    assert "skew=true" in final_plan(compute_prediction_error(predictions))


def test_duplicate_request_grouping_uses_skew_join_for_hot_key(
    spark, final_plan, skew_shows
):
    requests = spark.range(20_000).selectExpr(
        "string(id) AS service_request_id",
        "IF(id % 10 = 0, string(id), 'heavy') AS service_name",
        "timestamp_seconds(id % 69 * 3000) AS requested_datetime",
        "37.5D AS latitude",
        "-122.5D AS longitude",
    )
    assert re.search(
        r"skew=true\) \[group#", final_plan(group_duplicate_requests(requests))
    )


def test_shortest_paths_iteration_prunes_unreached_partitions(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df, **kwargs):
        df.explain()
        return materialize(df, **kwargs)

    monkeypatch.setattr(graph, "materialize", explain_and_materialize)
    disjoint_edges = spark.range(0, 400, 2).selectExpr(
        "id AS src", "id + 1 AS dst", "5L AS cost"
    )
    assert (
        graph.shortest_paths(
            disjoint_edges, spark.range(1).toDF("node"), edges_per_task=50
        ).count()
        == 2
    )
    assert re.findall(
        r"PartitionFilters: \[[^]]*block#\d+ = (\d+)", capsys.readouterr().out
    ) == ["0"]
