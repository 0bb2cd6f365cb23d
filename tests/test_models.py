"""Tests that evaluate the models on held-out data."""

import json
import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from freightlake.analytics.events import latest_sent_at
from freightlake.analytics.lifecycle import split_journeys, find_overdue_shipments
from freightlake.models import delay_risk, queries
from freightlake.models.anomalies import find_anomalies
from freightlake.models.driver_segments import PROFILE_FEATURES, segment
from freightlake.models.evaluation import METRICS_FILE, is_held_out
from freightlake.models.volume_forecast import backtest_week
from freightlake.operators.keyed import keep_latest
from freightlake.sources.datasets import SILVER
from freightlake.sql_definitions import load_sql
from freightlake.streaming.queries import stream_delay_scoring
from tests.builders import DAY, HOUR, at, make_df, silver_row
from tests.compare import assert_same_rows, records, run_sql, sorted_tuples


def area_under_roc(scored_pdf):
    """Compute ROC AUC by comparing the scores of all delayed/on-time delivery pairs."""
    scores = scored_pdf.delay_probability.to_numpy()
    is_delayed = scored_pdf.is_delayed.to_numpy(bool)
    return (np.sign(scores[is_delayed, None] - scores[~is_delayed]).mean() + 1) / 2


def test_delay_risk_meets_holdout_auc_threshold_and_is_calibrated(
    spark, supplied_data, tmp_path
):
    silver_df = SILVER.read(spark, supplied_data(0.1))
    model_path = tmp_path / "model"
    scored_pdf = delay_risk.train_and_evaluate(silver_df, str(model_path)).toPandas()
    train_pdf = scored_pdf[~scored_pdf.is_test]
    test_pdf = scored_pdf[scored_pdf.is_test]
    assert len(test_pdf) >= 500
    assert area_under_roc(test_pdf) >= 0.75
    assert train_pdf.delay_probability.mean() == pytest.approx(
        train_pdf.is_delayed.mean(), abs=0.01
    )
    reported_auc = json.loads((model_path / METRICS_FILE).read_text())["roc_area"]
    assert reported_auc == pytest.approx(area_under_roc(test_pdf), abs=0.002)


def test_delay_risk_scores_edge_cases_and_ignores_test_labels(spark, odd_data):
    silver_df = SILVER.read(spark, odd_data)
    scored_df = queries.delay_risk_model(spark, odd_data)
    expected = run_sql(load_sql("labelled_deliveries"), odd_data)
    assert_same_rows(scored_df.drop("delay_probability"), expected)
    assert all(0 <= row["delay_probability"] <= 1 for row in records(scored_df))

    flipped_label = col("is_delayed") != is_held_out("kafka_timestamp", silver_df)
    rescored_df = queries.delay_risk_model(
        spark, {SILVER.name: silver_df.withColumn("is_delayed", flipped_label)}
    )
    assert_same_rows(rescored_df.drop("is_delayed"), scored_df.drop("is_delayed"))


@pytest.mark.parametrize(("history", "expected"), [(0, 0.5), (20, 0.0)])
def test_delay_risk_handles_empty_or_single_class_training_data(
    spark, history, expected
):
    rows = [silver_row(f"e{n}", status="DELIVERED") for n in range(history)]
    rows.append(
        silver_row("new", sent=30 * DAY, status="DELIVERED", elapsed_minutes=999)
    )
    scored_df = queries.delay_risk_model(
        spark, {SILVER.name: make_df(spark, rows, SILVER.schema)}
    )
    assert scored_df.where("is_test").first().delay_probability == pytest.approx(
        expected, abs=0.03
    )


def test_delivery_time_model_outperforms_booked_estimate(spark, supplied_data):
    predictions_df = queries.delivery_time_model(spark, supplied_data(0.1)).where(
        "is_test"
    )
    test_pdf = predictions_df.join(
        SILVER.read(spark, supplied_data(0.1)), "event_id"
    ).toPandas()
    baseline_minutes = test_pdf.estimated_delivery_minutes - test_pdf.elapsed_minutes
    estimates = (test_pdf.predicted_minutes, baseline_minutes)
    errors = [
        (estimate - test_pdf.actual_minutes).abs().median() for estimate in estimates
    ]
    assert len(test_pdf) >= 1000
    assert errors[0] <= 0.4 * errors[1]


def test_delivery_time_model_scores_all_edge_case_rows(spark, odd_data, any_slices):
    predictions_df = queries.delivery_time_model(spark, odd_data)
    expected = run_sql(load_sql("labelled_events"), odd_data)
    assert_same_rows(predictions_df.drop("predicted_minutes"), expected)
    assert all(
        0 <= row["predicted_minutes"] < math.inf for row in records(predictions_df)
    )


def test_delivery_time_model_has_no_leakage_from_holdout_week(spark, supplied_data):
    silver_df = SILVER.read(spark, supplied_data(0.01))
    event_ts = col("event_timestamp")
    is_test_delivery = (col("status") == "DELIVERED") & is_held_out(
        "event_timestamp", silver_df
    )
    shifted_ts = when(
        is_test_delivery, event_ts + expr("INTERVAL 1 MILLISECOND")
    ).otherwise(event_ts)
    baseline_df, perturbed_df = (
        queries.delivery_time_model(spark, {SILVER.name: df}).where("NOT is_test")
        for df in (
            silver_df,
            silver_df.withColumn("event_timestamp", shifted_ts).repartition(5),
        )
    )
    assert_same_rows(baseline_df, perturbed_df)


def test_open_shipment_eta_reflects_historical_delivery_times(spark):
    def make_in_transit_row(shipment_id, elapsed_minutes):
        fields = {
            "shipment_id": shipment_id,
            "status": "IN_TRANSIT",
            "elapsed_minutes": elapsed_minutes,
        }
        return silver_row(f"{shipment_id} left", 0, **fields)

    rows = [
        make_in_transit_row("open", 30),
        make_in_transit_row("slow", 70),
        make_in_transit_row("lost", 30),
    ]
    rows.append(silver_row("loss", 5, shipment_id="lost", status="LOST"))
    for i, minutes in enumerate([*range(55, 66), 10_000 * DAY]):
        rows.append(make_in_transit_row(f"S{i}", 30))
        rows.append(
            silver_row(f"d{i}", minutes, shipment_id=f"S{i}", status="DELIVERED")
        )
    eta_df = queries.open_shipment_eta(
        spark, {SILVER.name: make_df(spark, rows, SILVER.schema)}
    )
    assert sorted_tuples(eta_df, "shipment_id", "is_expected_late") == [
        ("open", False),
        ("slow", True),
    ]
    assert all(
        abs(row["expected_at"] - at(60)) < timedelta(minutes=5)
        for row in records(eta_df)
    )


def test_open_shipment_eta_is_consistent_with_lifecycle_reports(spark, supplied_data):
    silver_df = SILVER.read(spark, supplied_data(0.1))
    eta_df = queries.open_shipment_eta(spark, supplied_data(0.1))
    assert eta_df.count() > 200
    assert eta_df.where(col("expected_at") < latest_sent_at(silver_df)).isEmpty()
    assert (
        eta_df.where("NOT is_expected_late")
        .join(find_overdue_shipments(silver_df), "shipment_id")
        .isEmpty()
    )
    latest_journeys_df = keep_latest(
        split_journeys(silver_df), ["shipment_id"], ["journey_no"]
    )
    assert eta_df.join(
        latest_journeys_df.where("is_delivered"), "shipment_id"
    ).isEmpty()


def test_forecast_outperforms_warehouse_mean_baseline(spark, supplied_data):
    forecast_pdf = queries.daily_volume_forecast(spark, supplied_data(0.1)).toPandas()
    joined_pdf = forecast_pdf.merge(
        run_sql(load_sql("last_week_volumes"), supplied_data(0.1)).to_pandas()
    )
    errors = (
        joined_pdf[["forecast_shipments", "history_mean"]]
        .sub(joined_pdf.actual_shipments, axis=0)
        .abs()
    )
    assert len(joined_pdf) == len(forecast_pdf)
    assert errors.forecast_shipments.sum() <= 0.6 * errors.history_mean.sum()


def test_forecast_covers_edge_case_warehouses(spark, odd_data):
    forecast_df = queries.daily_volume_forecast(spark, odd_data)
    expected = run_sql(load_sql("last_week_volumes"), odd_data).drop_columns(
        "history_mean"
    )
    assert_same_rows(forecast_df.drop("forecast_shipments"), expected)
    assert all(
        0 <= row["forecast_shipments"] < math.inf for row in records(forecast_df)
    )


def test_forecast_ignores_holiday_outlier_and_holdout_week(spark):
    volumes = [3, 3, 3, 3, 3, 1, 0] * 5 + [9] * 7
    volumes[16] = 0
    rows = [
        silver_row(f"{day}/{n}", day * DAY, sent=day * DAY)
        for day, volume in enumerate(volumes)
        for n in range(volume)
    ]
    forecast = sorted_tuples(backtest_week(make_df(spark, rows, SILVER.schema)))
    assert [row[2:] for row in forecast] == [(9, volume) for volume in volumes[:7]]


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_segments_are_compact_and_profiles_map_to_nearest_centroid(
    spark, supplied_data, scale
):
    segments_df = queries.driver_segments(spark, supplied_data(scale))
    expected = run_sql(load_sql("driver_profiles"), supplied_data(scale))
    assert_same_rows(segments_df.drop("segment"), expected)

    segments_pdf = segments_df.toPandas()
    features = segments_pdf[list(PROFILE_FEATURES)].to_numpy()
    labels = segments_pdf.segment.to_numpy()
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [standardized[labels == label].mean(axis=0) for label in range(4)]
    )
    squared_distances = ((standardized[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((standardized - centroids[labels]) ** 2).sum() <= 0.5 * (
        standardized**2
    ).sum()


def test_identical_profiles_get_same_segment(spark):
    profiles_df = spark.createDataFrame(
        [(name, 50.0, 0.1, 0.0) for name in "abc"], ["id", *PROFILE_FEATURES]
    )
    assert sorted_tuples(segment(profiles_df), "segment") == [(0,)] * 3


def test_anomaly_detection_uses_per_vehicle_baseline(spark, any_slices):
    def generate_readings(vehicle_id, temperature, speed, overrides, num_readings=30):
        for n in range(num_readings):
            defaults = {
                "temperature_c": temperature + n % 3,
                "vehicle_speed_kmh": speed + n % 5 if n % 2 else 0,
                "fuel_level_pct": 100 - n % 20 * 3,
            }
            fields = defaults | overrides.get(n, {})
            yield silver_row(
                f"{vehicle_id} {n}", n * HOUR, vehicle_id=vehicle_id, **fields
            )

    reefer_overrides = {
        4: {"temperature_c": 18.0},
        5: {"temperature_c": math.nan},
        19: {"fuel_level_pct": 20},
    }
    rows = [
        *generate_readings("reefer", 3.0, 90, reefer_overrides),
        *generate_readings(
            "van", 17.0, 40, {7: {"vehicle_speed_kmh": 92}, 8: {"temperature_c": 85.0}}
        ),
        *generate_readings(
            "new", 17.0, 40, {1: {"temperature_c": 85.0}}, num_readings=3
        ),
        silver_row("untimed", None, vehicle_id="reefer", temperature_c=19.0),
    ]
    anomalies_df = find_anomalies(make_df(spark, rows, SILVER.schema))
    assert sorted_tuples(anomalies_df, "event_id", "measure", "missed_by_limits") == [
        ("new 1", "temperature_c", False),
        ("reefer 19", "fuel_pct_per_hour", True),
        ("reefer 4", "temperature_c", True),
        ("untimed", "temperature_c", True),
        ("van 7", "vehicle_speed_kmh", True),
        ("van 8", "temperature_c", False),
    ]
    assert sorted_tuples(anomalies_df.where("is_fleet_baseline"), "event_id") == [
        ("new 1",)
    ]
