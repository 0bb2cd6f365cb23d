"""Tests for the end-to-end refresh, failure recovery and export."""

import logging
import os
from dataclasses import replace
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import raise_error

from freightlake.plans import marts, star
from freightlake.plans.dimensions import DIMENSIONS, DRIVER
from freightlake.plans.publish import row_counts
from freightlake.plans.refresh import STAGES, StageFailed, refresh
from freightlake.schema import BRONZE
from freightlake.sources.tables import BatchId
from freightlake.sources.targets import DatabaseTarget, FolderTarget
from tests.builders import DAY, bronze_row, make_df, payload
from tests.compare import assert_same_rows, sorted_tuples
from tests.sample import BRONZE_ROWS

SAMPLE_COUNTS = {
    "DIM_DRIVER": 2,
    "DIM_VEHICLE": 2,
    "DIM_WAREHOUSE": 2,
    "DIM_DESTINATION": 2,
    "DIM_STATUS": 7,
    "DIM_DATE": 4,
    "FACT_SHIPMENT_EVENTS": 10,
    "WAREHOUSE_KPI": 2,
    "DRIVER_KPI": 2,
    "VEHICLE_KPI": 2,
    "STATUS_KPI": 7,
    "DAILY_KPI": 2,
}
# Dummy password, used only in tests.
SECRET_OPTIONS = {"password": "made-up"}


@pytest.fixture(autouse=True)
def sample_in_bronze(spark, lake):
    lake.bronze.append(make_df(spark, BRONZE_ROWS, BRONZE), BatchId.unique())


@pytest.fixture
def target(tmp_path):
    return FolderTarget(str(tmp_path / "export"), options=SECRET_OPTIONS)


def test_published_tables_match_sources_after_two_refreshes(lake, target):
    refresh(lake, target)
    published = refresh(lake, target, incremental=True)
    assert dict(sorted_tuples(row_counts(published))) == SAMPLE_COUNTS
    assert_same_rows(published["FACT_SHIPMENT_EVENTS"], star.fact_table(lake).read())
    for source in (*DIMENSIONS, *marts.MARTS):
        assert_same_rows(published[source.name.upper()], source.table(lake).read())


def test_incremental_star_refresh_catches_up_after_silver_only_runs(
    spark, lake, target
):
    refresh(lake, target, incremental=True, stages=["silver", "star"])
    unchanged_files = star.fact_table(lake).read(["2025-01-06"]).inputFiles()
    for offset, event in enumerate(
        [payload("e09", 9 * DAY, driver_id="D3"), payload("e20")], 20
    ):
        batch_df = make_df(spark, [bronze_row(offset, event, sent=offset)], BRONZE)
        lake.bronze.append(batch_df, BatchId.unique())
        refresh(lake, target, incremental=True, stages=["silver"])
    published = refresh(lake, target, incremental=True)

    assert set(unchanged_files) < set(star.fact_table(lake).read().inputFiles())
    assert lake.silver.read().count() == 11
    assert_same_rows(
        published["FACT_SHIPMENT_EVENTS"], star.build_fact(lake.silver.read(), {})
    )
    assert_same_rows(
        published["DRIVER_KPI"], marts.DRIVER_KPI.from_events(lake.silver.read())
    )


def test_incremental_star_refresh_includes_rows_from_full_merge(spark, lake, target):
    refresh(lake, target, incremental=True, stages=["silver", "star"])
    batch_df = make_df(spark, [bronze_row(20, payload("e20"), sent=20)], BRONZE)
    lake.bronze.append(batch_df, BatchId.unique())
    refresh(lake, target, stages=["silver"])
    refresh(lake, target, incremental=True, stages=["star"])
    assert star.fact_table(lake).read().count() == 11


def test_publishes_tables_in_order_without_logging_secrets(lake, target, caplog):
    with caplog.at_level(logging.INFO, "freightlake"):
        for stage in STAGES:
            refresh(lake, target, stages=[stage])
    names = [
        record.args[0] for record in caplog.records if record.name.endswith("publish")
    ]
    assert all(name.startswith("DIM_") for name in names[:6])
    assert (names[6], set(names)) == ("FACT_SHIPMENT_EVENTS", set(SAMPLE_COUNTS))
    assert "10 refined rows" in caplog.text
    assert "made-up" not in caplog.text


def test_stage_failure_aborts_refresh_and_rerun_recovers(lake, target, monkeypatch):
    with monkeypatch.context() as patch:
        original_build = star.build_fact
        error_expr = raise_error("lost").cast("boolean")
        patch.setattr(
            star,
            "build_fact",
            lambda *args: original_build(*args).withColumn("is_delayed", error_expr),
        )
        with pytest.raises(StageFailed, match="star stage"):
            refresh(lake, target)

    assert lake.silver.read().count() == 10
    assert DRIVER.table(lake).exists() and not star.fact_table(lake).exists()
    assert not any(mart.table(lake).exists() for mart in marts.MARTS)
    assert not os.path.exists(target.path)
    assert dict(sorted_tuples(row_counts(refresh(lake, target)))) == SAMPLE_COUNTS


def test_initial_refresh_builds_layers_as_catalog_tables(spark, lake, target):
    spark.sql("CREATE NAMESPACE logistics")
    catalog_lake = replace(lake, table_format="parquet", namespace="logistics")
    catalog_lake.bronze.append(lake.bronze.read(), BatchId.unique())
    assert (
        dict(sorted_tuples(row_counts(refresh(catalog_lake, target)))) == SAMPLE_COUNTS
    )
    assert spark.table("logistics.gold_status_kpi").count() == 7


def test_failed_export_preserves_existing_table(spark, target):
    df = spark.range(3)
    target.write("T", df)
    with pytest.raises(Exception, match="lost"):
        target.write("T", df.select(raise_error("lost").cast("long").alias("id")))
    assert target.read(spark, "T", df.schema).count() == 3


def test_database_target_overwrites_named_table():
    target = DatabaseTarget(options=SECRET_OPTIONS)
    mock_df = MagicMock()
    target.write("DIM_DATE", mock_df)
    mock_df.write.save.assert_called_once_with(
        format="jdbc", mode="overwrite", dbtable="DIM_DATE", **SECRET_OPTIONS
    )
    assert "made-up" not in repr(target)
