"""Tests that jobs minimize shuffles of wide rows when writing tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from freightlake.plans.refresh import refresh
from freightlake.plans.silver import merge_new_bronze
from freightlake.plans.star import fact_table
from freightlake.schema import BRONZE, SILVER
from freightlake.sources.tables import BatchId
from freightlake.sources.targets import FolderTarget
from tests.builders import DAY, bronze_row, make_df, payload, silver_row
from tests.compare import sorted_tuples


@pytest.fixture
def history(spark, lake):
    lake.silver.replace(
        make_df(spark, [silver_row("corrected"), silver_row("kept")], SILVER)
    )


@pytest.fixture
def shuffles_of(history, tiny_slices, monkeypatch, capsys):
    """Return a function that counts shuffles of a column in all writes after `history` is seeded."""
    exchange_inputs = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        exchange_inputs.extend(
            re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda column: sum(f"{column}#" in columns for columns in exchange_inputs)


def test_refresh_shuffles_new_messages_once_and_never_existing_rows(
    spark, lake, tmp_path, shuffles_of
):
    event_ids = ["corrected", "new", "new"]
    rows = [
        bronze_row(n, payload(event_id, fuel_level_pct=n))
        for n, event_id in enumerate(event_ids)
    ]
    lake.bronze.append(make_df(spark, rows * 2, BRONZE), BatchId.unique())
    for run_count in (1, 2):
        refresh(lake, FolderTarget(str(tmp_path / "export")), stages=["silver", "star"])
        fact_rows = sorted_tuples(fact_table(lake).read(), "event_id", "fuel_level_pct")
        assert fact_rows == [("corrected", 0), ("kept", 50), ("new", 2)]
        assert (shuffles_of("raw_json"), shuffles_of("temperature_c")) == (
            run_count,
            run_count,
        )


def test_weekly_merge_shuffles_only_its_own_messages_once(spark, lake, shuffles_of):
    rows = [
        bronze_row(
            2 * week + n, payload(event_id, fuel_level_pct=week), sent=week * 7 * DAY
        )
        for week in (0, 1)
        for n, event_id in enumerate(["corrected", f"week {week}"])
    ]
    lake.bronze.append(make_df(spark, rows, BRONZE), BatchId.unique())
    assert merge_new_bronze(lake) == 2
    silver_rows = sorted_tuples(lake.silver.read(), "event_id", "fuel_level_pct")
    assert silver_rows == [("corrected", 1), ("kept", 50), ("week 0", 0), ("week 1", 1)]
    assert shuffles_of("raw_json") == 2
