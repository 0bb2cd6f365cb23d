"""Bitmap filters that avoid shuffling wide rows.

Rows are selected on a narrow projection and recorded as one bit per row. The bitmaps are then
broadcast to filter the full rows without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    call_function,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from freightlake.runtime.scratch import materialize

FILE = "_file"
_ROW_INDEX = "_row"
_METADATA_FILE_PATH = "_metadata.file_path"
_METADATA_ROW_INDEX = "_metadata.row_index"

# The size of a ``bitmap_construct_agg`` bitmap, and the number of bitmaps that fit in 32 MiB.
_BITMAP_BITS = 32_768
_MAX_BROADCAST_BITMAPS = 8_192

_BLOOM_BITS_PER_KEY = 32


def with_row_positions(scan: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a Parquet scan, along with each row's file path and row index."""
    return scan.select(
        *columns,
        col(_METADATA_FILE_PATH).alias(FILE),
        col(_METADATA_ROW_INDEX).alias(_ROW_INDEX),
    )


def build_row_bitmaps(selected: DataFrame) -> DataFrame:
    """Materialize bitmaps per :data:`FILE` for rows selected from :func:`with_row_positions`."""
    return materialize(_aggregate_bitmaps(selected, col(_ROW_INDEX), FILE))


def filter_by_bitmaps(scan: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Keep the rows of a Parquet scan that were recorded by :func:`build_row_bitmaps`."""
    return _join_bitmaps(scan, bitmaps, "left_semi")


def exclude_by_bitmaps(scan: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop the rows of a Parquet scan that were recorded by :func:`build_row_bitmaps`."""
    return _join_bitmaps(scan, bitmaps, "left_anti")


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``lookup``, plus some false positives, without shuffling ``rows``.

    The false positive rate is about 1 in 32. The filter size is capped, so the rate rises once
    ``lookup`` has more than eight million keys.
    """
    num_bitmaps = min(
        lookup.count() * _BLOOM_BITS_PER_KEY // _BITMAP_BITS + 1, _MAX_BROADCAST_BITMAPS
    )
    cast_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    bit_index = pmod(xxhash64(*cast_keys), lit(num_bitmaps * _BITMAP_BITS))
    # Repartition by bucket first so each task does not shuffle its own copy of every bitmap.
    bit_indexes = lookup.select(bit_index.alias("slot")).repartition(
        _bitmap_bucket(col("slot"))
    )
    return rows.join(
        broadcast(_aggregate_bitmaps(bit_indexes, col("slot"))),
        _is_bit_set(bit_index),
        "left_semi",
    )


def _join_bitmaps(scan: DataFrame, bitmaps: DataFrame, how: str) -> DataFrame:
    """Join rows to bitmaps, shuffling once by file and bucket if too large to broadcast."""
    strategy = (
        "broadcast" if bitmaps.count() <= _MAX_BROADCAST_BITMAPS else "shuffle_hash"
    )
    rows = with_row_positions(scan, *scan.columns)
    is_selected = (rows[FILE] == bitmaps[FILE]) & _is_bit_set(col(_ROW_INDEX))
    return rows.join(bitmaps.hint(strategy), is_selected, how).select(*scan.columns)


def _bitmap_bucket(bit_index: Column) -> Column:
    return call_function("div", bit_index, lit(_BITMAP_BITS))


def _aggregate_bitmaps(
    rows: DataFrame, bit_index: Column, *group_cols: str
) -> DataFrame:
    bits = bitmap_construct_agg(bit_index % _BITMAP_BITS).alias("_bits")
    return rows.groupBy(*group_cols, _bitmap_bucket(bit_index).alias("_bitmap")).agg(
        bits
    )


def _is_bit_set(bit_index: Column) -> Column:
    """Build a join condition testing ``bit_index`` against :func:`_aggregate_bitmaps` output."""
    offset = (bit_index % _BITMAP_BITS).cast("int")
    byte = conv(F.hex(substring("_bits", shiftright(offset, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return (_bitmap_bucket(bit_index) == col("_bitmap")) & (
        getbit(byte, offset % 8) == 1
    )
