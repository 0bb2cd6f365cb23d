"""Test filtering by row position with bitmaps and by key with Bloom filters."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from freightlake.operators import bitmaps
from freightlake.operators.bitmaps import (
    build_row_bitmaps,
    filter_by_bitmaps,
    apply_bloom_filter,
    exclude_by_bitmaps,
    with_row_positions,
)


def ids(df):
    return sorted(df.toArrow()["id"].to_pylist())


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_bitmaps_select_and_exclude_exact_rows_across_files(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(bitmaps, "_MAX_BROADCAST_BITMAPS", broadcast_limit)
    for start_id in (0, 40_000):
        table = pa.table({"id": range(start_id, start_id + 40_000)})
        pq.write_table(
            table, tmp_path / f"from {start_id}.parquet", row_group_size=9_000
        )
    source_df = spark.read.parquet(str(tmp_path))
    row_bitmaps = build_row_bitmaps(
        with_row_positions(source_df.where("id >= 10000"), "id").where("id % 3 > 0")
    )
    selected_ids = {n for n in range(10_000, 80_000) if n % 3}
    assert ids(filter_by_bitmaps(source_df, row_bitmaps)) == sorted(selected_ids)
    assert ids(exclude_by_bitmaps(source_df, row_bitmaps)) == sorted(
        set(range(80_000)) - selected_ids
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 20).selectExpr("CAST(id AS int) AS id")
    matched_ids = ids(apply_bloom_filter(spark.range(50_000), keys_df, ["id"]))
    assert set(matched_ids) >= set(range(0, 50_000, 20))
    assert len(matched_ids) == len(set(matched_ids)) < 5_000
