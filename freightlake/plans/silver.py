"""Silver layer: one row per event, validated and classified."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from freightlake.functions.clock import parse_iso, week_start
from freightlake.functions.rules import (
    DEFAULT_LIMITS,
    RiskLimits,
    is_delayed,
    is_valid,
    stage_number,
)
from freightlake.operators.bitmaps import (
    build_row_bitmaps,
    filter_by_bitmaps,
    with_row_positions,
)
from freightlake.operators.keyed import keep_latest, drop_nulls
from freightlake.plans.lakehouse import Lakehouse
from freightlake.runtime.scratch import scratch_scope
from freightlake.schema import SEND_ORDER

log = logging.getLogger(__name__)


def deduplicate_events(bronze: DataFrame, in_files: bool = False) -> DataFrame:
    """Keep the latest version of each event by send order, breaking ties by latest ingestion time.

    Set ``in_files`` only if ``bronze`` is a Parquet file scan, optionally filtered. Versions are
    then selected eagerly from the id and ordering columns, keeping payloads out of that shuffle.
    """
    order_columns = [*SEND_ORDER, "ingestion_timestamp"]
    versions = (
        with_row_positions(bronze, "event_id", *order_columns) if in_files else bronze
    )
    latest = keep_latest(drop_nulls(versions, "event_id"), ["event_id"], order_columns)
    return filter_by_bitmaps(bronze, build_row_bitmaps(latest)) if in_files else latest


def enrich_events(events: DataFrame, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Add the parsed timestamp, delivery stage, delay flag and three risk labels to each event."""
    return events.withColumns(
        {
            "event_timestamp": parse_iso("event_time"),
            "delivery_progress": stage_number(),
            "is_delayed": is_delayed(),
            "fuel_risk": limits.fuel_risk(),
            "speed_risk": limits.speed_risk(),
            "temperature_risk": limits.temperature_risk(),
        }
    )


def refine(
    bronze: DataFrame, limits: RiskLimits = DEFAULT_LIMITS, in_files: bool = False
) -> DataFrame:
    """Deduplicate, validate and enrich Bronze rows to produce Silver rows.

    Deduplication runs before validation because the latest version is authoritative: an invalid
    correction drops the event instead of falling back to the version it was meant to replace.
    For ``in_files``, see :func:`deduplicate_events`.
    """
    return enrich_events(deduplicate_events(bronze, in_files).where(is_valid()), limits)


def merge_bronze(lake: Lakehouse, limits: RiskLimits = DEFAULT_LIMITS) -> int:
    """Refine all of Bronze and upsert it into Silver, which is created if it does not exist.

    Matched rows are always overwritten, and none are deleted. Returns the number of refined rows.
    """
    action = "merged into" if lake.silver.exists() else "written as the first load of"
    refined_count = _merge_refined(lake, lake.bronze.read(), limits)
    log.info("%d refined rows %s Silver", refined_count, action)
    return refined_count


def merge_new_bronze(
    lake: Lakehouse, limits: RiskLimits = DEFAULT_LIMITS, max_weeks: int | None = None
) -> int:
    """Merge only the Bronze rows ingested since the last call, a week at a time, oldest first.

    Each merge records an ingestion-time high-water mark in Silver, so an interrupted run resumes at
    the first unprocessed week. Returns the number of weeks merged, which ``max_weeks`` can limit.
    """
    ingested_at = col("ingestion_timestamp")
    by_week = pending_bronze(lake).groupBy(week_start(ingested_at))
    weeks = sorted(by_week.agg(F.max(unix_micros(ingested_at))).collect())[:max_weeks]
    for week, high_water_mark in weeks:
        batch = pending_bronze(lake).where(
            ingested_at <= timestamp_micros(lit(high_water_mark))
        )
        _merge_refined(lake, batch, limits, progress=str(high_water_mark))
        log.info("Bronze of the week of %s merged into Silver", week)
    return len(weeks)


def pending_bronze(lake: Lakehouse) -> DataFrame:
    """Return the Bronze rows not yet merged incrementally, without listing older partitions."""
    progress = lake.silver.progress()
    if progress is None:
        return lake.bronze.read()
    first_day = date(1970, 1, 1) + timedelta(microseconds=int(progress))
    return ingested_after(lake.bronze.read_recent(first_day.isoformat()), progress)


def ingested_after(df: DataFrame, progress: str | None) -> DataFrame:
    """Return rows ingested after :func:`merge_new_bronze`'s high-water mark, or all if unset."""
    if progress is None:
        return df
    return df.where(col("ingestion_timestamp") > timestamp_micros(lit(int(progress))))


def _merge_refined(
    lake: Lakehouse, bronze: DataFrame, limits: RiskLimits, progress: str | None = None
) -> int:
    with scratch_scope():
        # A transactional table format may move rows to other files between two reads.
        refined = refine(bronze, limits, in_files=not lake.table_format)
        return lake.silver.merge(refined, progress=progress)
