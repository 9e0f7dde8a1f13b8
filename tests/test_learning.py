"""Tests for the ML models: holdout metrics on sample data, data leakage past the cutoff, and edge-case inputs."""

from collections import Counter
from datetime import UTC, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmart.analytics.demand import count_daily_requests
from civicmart.learning import delays, intake, jobs, volume
from civicmart.sources.inputs import read_table
from tests.compare import assert_same_rows, connect, expected
from tests.samples import add_file, at, frame, read_rows, collect_tuples


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


def test_delay_predictions_beat_mean_baseline(spark, data_dir):
    fact_pdf = expected("fact_transit_performance", data_dir).to_pandas().dropna()
    is_training = fact_pdf.date_hour < jobs.DELAY_CUTOFF
    result = jobs.predict_route_delay(spark, data_dir).toPandas()
    assert len(result) == (~is_training).sum()
    mae = (
        (result.actual_delay_seconds - result.predicted_delay_seconds)
        .abs()
        .mean(skipna=False)
    )
    assert (
        mae
        < 0.7
        * (result.actual_delay_seconds - fact_pdf.avg_delay_seconds[is_training].mean())
        .abs()
        .mean()
    )


def test_delay_does_not_leak_into_own_or_earlier_predictions(spark, messy_dir):
    fact_df = spark.createDataFrame(expected("fact_transit_performance", messy_dir))
    weather_df = spark.createDataFrame(expected("stg_weather", messy_dir))
    shift_start = F.lit(jobs.DELAY_CUTOFF + timedelta(days=2))
    shifted_delay = F.col("avg_delay_seconds") + F.when(
        F.col("date_hour") >= shift_start, 500
    ).otherwise(0)
    original_df, shifted_df = (
        delays.predict_delays(df, weather_df, jobs.DELAY_CUTOFF).where(
            F.col("date_hour") <= shift_start
        )
        for df in (fact_df, fact_df.withColumn("avg_delay_seconds", shifted_delay))
    )
    assert not original_df.where(F.col("date_hour") == shift_start).isEmpty()
    assert_same_rows(
        original_df.drop("actual_delay_seconds"),
        shifted_df.drop("actual_delay_seconds"),
    )


@pytest.mark.parametrize("training", [[], [60.0], [60.0, 9e18]])
def test_prediction_is_finite_for_unseen_route_without_weather(spark, training):
    rows = [
        (at("00:00") + timedelta(hours=n), "A", delay)
        for n, delay in enumerate(training)
    ]
    rows.append((at("20:00"), "B", 5.0))
    fact_df = frame(
        spark, "date_hour timestamp, route_id string, avg_delay_seconds double", rows
    )
    weather_df = frame(spark, "recorded_at timestamp, precipitation_mm double", [])
    (row,) = delays.predict_delays(
        fact_df, weather_df, at("12:00").replace(tzinfo=UTC)
    ).collect()
    assert np.isfinite(row.predicted_delay_seconds)


def test_agency_predictions_meet_accuracy_threshold(spark, data_dir):
    result = jobs.predict_request_agency(spark, data_dir).toPandas()
    holdout = (
        connect(data_dir)
        .sql(
            "SELECT row_id FROM provider_requests WHERE requested_datetime >= '2026-12-06'"
        )
        .df()
    )
    assert sorted(result.row_id) == sorted(holdout.row_id)
    assert result.predicted_agency.notna().all()
    labelled = result.dropna()
    assert (labelled.actual_agency == labelled.predicted_agency).mean() > 0.88


def test_agency_prediction_falls_back_to_coarser_groups_without_leakage(spark):
    train_cases = (
        [("Tree", "limb", "Parks")] * 4
        + [("Tree", "wire", "Power")] * 3
        + [("Road", None, "Works")] * 5
    )
    holdout_cases = [
        ("Tree", "wire", "x"),
        (None, "wire", "x"),
        ("Tree", "new", "x"),
        ("Road", None, "x"),
        ("new", None, "x"),
    ]
    rows = [
        {"row_id": n, "requested_datetime": at(time), "agency_responsible": agency}
        | {intake.SERVICE: service, intake.SUBTYPE: subtype}
        for time, cases in (("09:00", train_cases), ("12:00", holdout_cases))
        for n, (service, subtype, agency) in enumerate(cases)
    ]
    predictions_df = intake.predict_agency(
        frame(spark, "provider_requests", rows), at("12:00").replace(tzinfo=UTC)
    )
    assert [row[2] for row in collect_tuples(predictions_df)] == [
        "Power",
        "Power",
        "Parks",
        "Works",
        "Works",
    ]


@pytest.mark.parametrize(
    ("tables", "least_area"), [("data_dir", 0.8), ("messy_dir", 0.0)]
)
def test_slow_closure_predictions_meet_auc_threshold(
    spark, request, tables, least_area
):
    input_dir = request.getfixturevalue(tables)
    predictions_df = jobs.predict_slow_closure(spark, input_dir)
    labels_sql = """
        SELECT row_id,
               (status_description ILIKE 'closed' AND updated_datetime <= requested_datetime + INTERVAL 72 HOUR)
                   IS NOT TRUE AS is_slow
        FROM provider_requests
        QUALIFY requested_datetime BETWEEN '2026-12-06' AND max(updated_datetime) OVER () - INTERVAL 72 HOUR
    """
    assert_same_rows(
        predictions_df.drop("slow_probability"),
        connect(input_dir).sql(labels_sql).to_arrow_table(),
    )

    result = predictions_df.toPandas()
    n_slow = result.is_slow.sum()
    n_fast = (~result.is_slow).sum()
    auc = (
        result.slow_probability.rank()[result.is_slow].sum() - n_slow * (n_slow + 1) / 2
    ) / (n_slow * n_fast)
    assert result.slow_probability.between(0, 1).all()
    assert auc > least_area
    assert intake.area_under_roc(
        predictions_df, "slow_probability", "is_slow"
    ) == pytest.approx(auc, abs=0.005)


def test_volume_forecasts_beat_four_week_mean_baseline(spark, data_dir):
    counts = Counter(
        (row["neighborhoods_sffind_boundaries"], row["requested_datetime"].date())
        for row in read_rows(data_dir, "provider_requests")
        if row["requested_datetime"]
        and row["neighborhoods_sffind_boundaries"] is not None
    )
    first_day = jobs.FIRST_FORECAST_DAY
    neighborhoods = {neighborhood for neighborhood, day in counts if day < first_day}
    forecast_keys = [
        (neighborhood, first_day + timedelta(n))
        for neighborhood in neighborhoods
        for n in range(7)
    ]
    result = collect_tuples(jobs.forecast_incident_volume(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, counts[key]) for key in sorted(forecast_keys)
    ]

    def four_week_mean(neighborhood):
        return (
            sum(counts[neighborhood, first_day - timedelta(n)] for n in range(1, 29))
            / 28
        )

    assert min(row[3] for row in result) >= 0
    total_abs_error = sum(abs(actual - predicted) for _, _, actual, predicted in result)
    assert total_abs_error < 0.8 * sum(
        abs(actual - four_week_mean(neighborhood))
        for neighborhood, _, actual, _ in result
    )


def test_future_requests_do_not_leak_into_volume_forecast(spark, messy_dir):
    counts_df = count_daily_requests(read_table(spark, messy_dir, "provider_requests"))
    first_day = jobs.FIRST_FORECAST_DAY
    with_future_df, without_future_df = (
        volume.forecast_volume(df, first_day).drop("actual_count")
        for df in (counts_df, counts_df.where(counts_df.date < first_day))
    )
    assert_same_rows(with_future_df, without_future_df)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_zones_are_compact_and_points_are_assigned_to_nearest_centroid(
    spark, sample_data, size
):
    input_dir = str(sample_data / size)
    valid_coords_sql = """
        SELECT row_id, try_cast(lat AS DOUBLE) AS y, try_cast(long AS DOUBLE) AS x
        FROM provider_requests WHERE abs(y) <= 90 AND abs(x) <= 180 AND (y != 0 OR x != 0) ORDER BY row_id
    """
    valid_coords = connect(input_dir).sql(valid_coords_sql).df()
    result = (
        jobs.incident_service_zones(spark, input_dir).toPandas().sort_values("row_id")
    )
    assert list(result.row_id) == list(valid_coords.row_id)

    centroids = result.drop(columns="row_id").drop_duplicates()
    assert sorted(centroids.zone) == list(range(12))
    points = valid_coords[["y", "x"]].to_numpy()
    centroid_cols = ["centre_latitude", "centre_longitude"]
    squared_distances = ((points - result[centroid_cols].to_numpy()) ** 2).sum(axis=1)
    assert squared_distances == pytest.approx(
        ((points[:, None] - centroids[centroid_cols].to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert squared_distances.sum() < 0.1 * ((points - points.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_distinct_locations_than_zones(spark, tmp_path):
    add_file(tmp_path, "provider_requests", [{"row_id": 0, "lat": "0", "long": "0"}])
    assert jobs.incident_service_zones(spark, str(tmp_path)).isEmpty()
    add_file(
        tmp_path,
        "provider_requests",
        [{"row_id": row_id, "lat": "1.5", "long": "-2"} for row_id in (1, 2)],
    )
    assert collect_tuples(jobs.incident_service_zones(spark, str(tmp_path))) == [
        (1, 0, 1.5, -2.0),
        (2, 0, 1.5, -2.0),
    ]
