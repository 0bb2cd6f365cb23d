"""Sessionization of driver events into shifts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from freightlake.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    utc_date,
)
from freightlake.functions.rules import is_delivery
from freightlake.operators.keyed import drop_nulls
from freightlake.plans.lakehouse import Lakehouse
from freightlake.runtime.scratch import materialize
from freightlake.sources.folders import KeyedFolder
from freightlake.sources.tables import BatchId, Layout
from freightlake.streaming.runner import start_stream


def driver_shifts(lake: Lakehouse) -> KeyedFolder:
    """Return the table written by :func:`maintain_shifts`."""
    return lake.side_table(
        "driver_shifts", Layout(("driver_id", "ended_at"), "ended_at")
    )


def maintain_shifts(
    silver: DataFrame,
    lake: Lakehouse,
    every: str | None = None,
    session_gap: timedelta = timedelta(hours=4),
) -> StreamingQuery:
    """Sessionize each driver's events into shifts, splitting on gaps longer than ``session_gap``.

    Open shifts are stored too, and an arbitrarily late event can extend a shift or merge two.
    Spark's session windows support neither, so the stored shifts serve as the state.
    """
    gap_seconds = int(session_gap.total_seconds())
    table = driver_shifts(lake)
    event_intervals = drop_nulls(silver, "driver_id", "event_timestamp").select(
        "driver_id",
        col("event_timestamp").alias("started_at"),
        col("event_timestamp").alias("ended_at"),
        lit(1).alias("events"),
        is_delivery().cast("int").alias("deliveries"),
        col("vehicle_speed_kmh").alias("top_speed_kmh"),
    )

    def upsert_shifts(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.progress() == str(batch_id):
            return
        # Events in the same gap-sized time bucket always belong to one shift. Pre-aggregating them
        # reduces even a hot key, such as a shared login, to a few rows per day.
        intervals = _aggregate_intervals(
            batch_df, period_number("started_at", gap_seconds)
        )
        affected = None
        if table.exists():
            intervals = materialize(intervals)
            affected = materialize(_read_affected_shifts(table, intervals, gap_seconds))
            intervals = intervals.unionByName(affected)
        table.merge(
            _merge_intervals(intervals, gap_seconds),
            remove=affected,
            progress=str(batch_id),
        )

    return start_stream(
        event_intervals, lake.checkpoint("driver_shifts"), upsert_shifts, every
    )


def _aggregate_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate intervals by driver and ``group_key``."""
    grouped = intervals.withColumn("_part", group_key).groupBy("driver_id", "_part")
    return grouped.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("deliveries").alias("deliveries"),
        F.max("top_speed_kmh").alias("top_speed_kmh"),
    ).drop("_part")


def _merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each driver's intervals that overlap or are at most ``gap_seconds`` apart."""
    by_start = Window.partitionBy("driver_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_is_start", _exceeds_session_gap(prev_max_end, "started_at", gap_seconds)
    )
    return _aggregate_intervals(flagged, count_if("_is_start").over(by_start))


def _read_affected_shifts(
    table: KeyedFolder, intervals: DataFrame, gap_seconds: int
) -> DataFrame:
    """Read the stored shifts the new intervals could change, pruning earlier date partitions."""
    earliest = intervals.agg(unix_seconds(F.min("started_at"))).first()[0]
    shifts = table.read_from(
        utc_date(timestamp_seconds(lit(earliest).cast("long") - gap_seconds))
    )
    bounds = intervals.groupBy("driver_id").agg(
        F.min("started_at").alias("_from"), F.max("ended_at").alias("_to")
    )
    out_of_range = _exceeds_session_gap(
        "ended_at", "_from", gap_seconds
    ) | _exceeds_session_gap("_to", "started_at", gap_seconds)
    return shifts.join(bounds, "driver_id").where(~out_of_range).select(*shifts.columns)


def _exceeds_session_gap(end: Column | str, start: str, gap_seconds: int) -> Column:
    return micros_between(end, start) > gap_seconds * MICROS_PER_SECOND
