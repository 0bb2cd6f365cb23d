"""Test sketch error bounds and check delivery probabilities against their transition equations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from freightlake.analytics import queries
from freightlake.analytics.sketches import ID_COLUMNS, TELEMETRY_COLUMNS
from freightlake.sql_definitions import load_sql
from tests.compare import records, run_sql, sorted_tuples


@pytest.fixture(params=["supplied", "odd"])
def data_dir(request, supplied_data, odd_data):
    return supplied_data(0.1) if request.param == "supplied" else odd_data


def test_shipment_counts_are_within_five_percent(spark, data_dir):
    dated_events = run_sql(load_sql("dated_events"), data_dir)
    events = sorted_tuples(dated_events, "warehouse", "event_date", "shipment_id")
    first_day_by_warehouse = {}
    shipments_by_period = defaultdict(list)
    for warehouse, day, shipment_id in (event for event in events if None not in event):
        period_starts = {
            "day": day,
            "week": day - timedelta(days=day.weekday()),
            "month": day.replace(day=1),
            "all": first_day_by_warehouse.setdefault(warehouse, day),
        }
        for grain, start in period_starts.items():
            shipments_by_period[warehouse, grain, start].append(shipment_id)

    estimates = sorted_tuples(queries.approx_shipment_counts(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(shipments_by_period)
    for *period_key, total_events, estimate in estimates:
        shipment_ids = shipments_by_period[tuple(period_key)]
        assert total_events == len(shipment_ids)
        assert 1 <= estimate == pytest.approx(len(set(shipment_ids)), rel=0.05, abs=2)


def test_telemetry_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    readings_sql = f"(SELECT warehouse, COLUMNS({list(TELEMETRY_COLUMNS)})::DOUBLE FROM silver_shipments)"
    sorted_readings = run_sql(
        f"""
        SELECT warehouse, measure, list(reading ORDER BY reading)
        FROM {readings_sql} UNPIVOT (reading FOR measure IN {TELEMETRY_COLUMNS})
        WHERE warehouse IS NOT NULL AND NOT isnan(reading)
        GROUP BY ALL
        """,
        data_dir,
    )
    estimates = sorted_tuples(queries.approx_telemetry_quantiles(spark, data_dir))
    for row, (warehouse, measure, values) in zip(
        estimates, sorted_tuples(sorted_readings), strict=True
    ):
        assert row[:5] == (warehouse, measure, len(values), values[0], values[-1])
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), row[5:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1
            )


def test_all_hot_keys_are_reported_within_error_bounds(spark, data_dir):
    bronze = run_sql("SELECT * FROM bronze_shipments", data_dir)
    hot_key_rows = records(queries.approx_hot_keys(spark, data_dir))
    for column in ID_COLUMNS:
        counts = Counter(bronze[column].drop_null().to_pylist())
        total = counts.total()
        rows_by_key = {
            row["key_value"]: row for row in hot_key_rows if row["key_column"] == column
        }
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            rows_by_key
        )
        for key, row in rows_by_key.items():
            assert counts[key] >= 0.005 * total
            assert row["approx_rows"] == pytest.approx(counts[key], abs=0.005 * total)
            assert row["total_rows"] == total


def test_delivery_probabilities_equal_weighted_average_over_transitions(
    spark, data_dir
):
    actual = {
        status: metrics
        for status, *metrics in sorted_tuples(queries.delivery_odds(spark, data_dir))
    }
    metrics_by_status = {"DELIVERED": [0, 1, 0], None: [0, 0, 0], **actual}
    expected = defaultdict(lambda: [0, 0, 1])
    for status, next_status, transition_count in sorted_tuples(
        run_sql(load_sql("status_moves"), data_dir)
    ):
        expected[status][0] += transition_count
        for metric_index in (1, 2):
            expected[status][metric_index] += (
                transition_count
                / actual[status][0]
                * metrics_by_status[next_status][metric_index]
            )
    assert actual == {
        status: pytest.approx(metrics) for status, metrics in expected.items()
    }
