"""Approximate aggregations using fixed-size sketches, for when exact results shuffle too much."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from freightlake.functions.clock import utc_date
from freightlake.operators.keyed import drop_nulls
from freightlake.plans.lakehouse import Lakehouse
from freightlake.sources.folders import KeyedFolder
from freightlake.sources.tables import Layout

TELEMETRY_COLUMNS = (
    "temperature_c",
    "vehicle_speed_kmh",
    "fuel_level_pct",
    "elapsed_minutes",
)
ID_COLUMNS = ("shipment_id", "driver_id", "vehicle_id")

# 2 ** 14 registers take at most 16 KB and give a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.15%.
_KLL_SIZE = 2_000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Pre-merge partial sketches in this many salt buckets, so no single task merges them all.
_MERGE_GROUPS = 256


def summary_table(lake: Lakehouse) -> KeyedFolder:
    """Return the table for :func:`build_daily_summaries`. Merges upsert by warehouse and date."""
    return lake.side_table("daily_summaries", Layout(("warehouse", "event_date")))


def build_daily_summaries(silver: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of shipment ids per warehouse and day."""
    # Hash the ids because the sketch ignores empty strings, which are valid ids here.
    sketch = hll_sketch_agg(xxhash64("shipment_id"), _HLL_BITS)
    return (
        drop_nulls(silver, "warehouse", "event_timestamp")
        .groupBy("warehouse", utc_date("event_timestamp").alias("event_date"))
        .agg(count("*").alias("total_events"), sketch.alias("shipments"))
    )


def estimate_shipment_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct shipments per warehouse by day, week, month and overall from summaries."""
    day = col("event_date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
        "all": lit(None).cast("date"),
    }
    return (
        summaries.withColumns(period_starts)
        .unpivot(summaries.columns, list(period_starts), "grain", "start")
        .groupBy("warehouse", "grain", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            F.sum("total_events").alias("total_events"),
            hll_sketch_estimate(hll_union_agg("shipments")).alias("approx_shipments"),
        )
        .drop("start")
    )


def estimate_telemetry_quantiles(
    silver: DataFrame, measures: Sequence[str] = TELEMETRY_COLUMNS
) -> DataFrame:
    """Compute exact min/max and approximate quantiles per warehouse and measure, ignoring NaN."""

    def summarize_measure(measure: str) -> Column:
        value = nanvl(col(measure).cast("double"), lit(None))
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("readings"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            kll_sketch_agg_double(value, _KLL_SIZE).alias("sketch"),
        )

    estimates = kll_sketch_get_quantile_double("sketch", lit(list(_QUANTILES.values())))
    return (
        _group_with_salt(drop_nulls(silver, "warehouse"), "warehouse")
        .agg(array(*map(summarize_measure, measures)).alias("summaries"))
        .select("warehouse", inline("summaries"))
        .where(col("readings") > 0)
        .groupBy("warehouse", "measure")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .withColumns({name: estimates[index] for index, name in enumerate(_QUANTILES)})
        .drop("sketch")
    )


def find_hot_keys(
    bronze: DataFrame, columns: Sequence[str] = ID_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Find ids that make up at least ``min_share`` of a column's non-null values, in a single pass.

    The frequent-items sketch is accurate to within 10% of ``min_share``, so a cutoff at 75% of
    ``min_share`` returns every qualifying id and none below 50% of it.
    """
    max_items_tracked = ceil(40 / min_share)
    top_k = ceil(2 / min_share)
    ids = drop_nulls(
        bronze.unpivot([], list(columns), "key_column", "key_value"), "key_value"
    )
    partial_sketches = _group_with_salt(ids, "key_column").agg(
        expr(f"approx_top_k_accumulate(key_value, {max_items_tracked})").alias(
            "sketch"
        ),
        count("*").alias("total_rows"),
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    frequent_items = expr(f"approx_top_k_estimate(sketch, {top_k})")
    estimates = merged_sketches.select(
        "key_column",
        inline(frequent_items).alias("key_value", "approx_rows"),
        "total_rows",
    )
    return estimates.where(col("approx_rows") >= 0.75 * min_share * col("total_rows"))


def _group_with_salt(df: DataFrame, key: str) -> GroupedData:
    salted = df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
    return salted.groupBy(key, "merge_group")
