"""Hot key detection and salted joins.

A *slice* is the target maximum number of rows per key in a single task. Key frequencies are
estimated from a bounded sample, which affects only partitioning and never the result.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

# Session config key and default for the minimum number of rows per slice.
MIN_SLICE_SETTING = "spark.freightlake.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 50_000

_SAMPLED_ROWS_PER_SLICE = 20
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 65_536


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which is assumed to be sized for the data."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def sample_slices(df: DataFrame) -> tuple[DataFrame, int] | None:
    """Return a sample of ``df`` and the number of sampled rows that represent one slice.

    Returns None if the entire input fits in one slice.
    """
    spark = df.sparkSession
    target_slices = shuffle_partitions(spark) * _SLICES_PER_PARTITION
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_SETTING, None) or _DEFAULT_MIN_SLICE_ROWS
    )
    total_rows = df.count()
    slice_rows = max(min_slice_rows, total_rows // min(target_slices, _MAX_SLICES))
    if total_rows <= slice_rows:
        return None
    samples_per_slice = min(_SAMPLED_ROWS_PER_SLICE, slice_rows)
    return df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for materialized data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the auto-broadcast threshold, as the planner checks it."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    measure: DataFrame | None = None,
) -> DataFrame:
    """Join ``left``, which may have hot keys, to ``right``, which has few rows per key.

    If ``right`` is within the broadcast threshold, Spark is left to broadcast it. Otherwise, hot
    keys in ``left`` are salted and their ``right`` rows are replicated for every salt. Adaptive
    query execution cannot do this when ``right`` is aggregated on the join key, as is common here.

    ``how`` must be an inner join or any left join. Hot key detection scans ``left`` two more times;
    if that is expensive, pass a cheaper DataFrame with the same keys as ``measure``.
    """
    measure = left if measure is None else measure
    hot_keys = {} if fits_broadcast(right) else _slices_per_key(measure, keys)
    if not hot_keys:
        return left.join(right, list(keys), how)
    salt_counts = expr(
        f"map({', '.join(f'{key}L, {slices}' for key, slices in hot_keys.items())})"
    )
    num_salts = coalesce(salt_counts[xxhash64(*keys)], lit(1))
    # Include the partition id so that even identical rows can get different salts.
    salt = pmod(F.hash(*_hashable_columns(left), spark_partition_id()), num_salts)
    salt_col = f"_salt_{uuid4().hex}"
    replicated = right.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return (
        left.withColumn(salt_col, salt)
        .join(replicated, [*keys, salt_col], how)
        .drop(salt_col)
    )


def _hashable_columns(df: DataFrame) -> list[Column]:
    names = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return [col(f"`{name.replace('`', '``')}`") for name in names]


def _slices_per_key(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of slices it needs. Other keys are omitted."""
    sampled = sample_slices(df.select(xxhash64(*keys).alias("key")))
    if sampled is None:
        return {}
    sample, samples_per_slice = sampled
    slice_counts = sample.groupBy("key").agg(
        ceil(count("*") / samples_per_slice).alias("slices")
    )
    return dict(slice_counts.where(col("slices") > 1).collect())
