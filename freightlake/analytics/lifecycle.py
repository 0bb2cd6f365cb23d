"""Shipment lifecycle and status transition reports.

Rows with the same shipment id are treated as one shipment, even if the id was reused. Events are
ordered by timestamp, then by event id. Unless stated otherwise, null timestamps are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnan,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from freightlake.analytics.events import (
    latest_sent_at,
    next_time_after_run,
    group_ordered_events,
)
from freightlake.functions.clock import minutes_between, whole_minutes_between
from freightlake.functions.rules import (
    COLD_RISK,
    DEFAULT_LIMITS,
    NORMAL,
    RiskLimits,
    is_delivery,
)
from freightlake.operators.keyed import drop_nulls
from freightlake.operators.ordered import next_row, previous_row
from freightlake.operators.skew import skew_join
from freightlake.runtime.scratch import materialize
from freightlake.schema import CREATED, EVENT_ORDER, STAGES


def compute_elapsed_time(silver: DataFrame) -> DataFrame:
    """Compute each event's whole minutes since its shipment's first event, and the sender's drift.

    ``drift_minutes`` is positive when the reported elapsed time exceeds the computed value.
    """
    timestamped = drop_nulls(silver, "event_timestamp")
    events = timestamped.select(
        "event_id", "shipment_id", "event_timestamp", "elapsed_minutes"
    )
    start_times = events.groupBy("shipment_id").agg(
        F.min("event_timestamp").alias("started_at")
    )
    minutes = whole_minutes_between("started_at", "event_timestamp")
    return skew_join(events, materialize(start_times), ["shipment_id"]).select(
        "event_id",
        "shipment_id",
        "event_timestamp",
        "started_at",
        minutes.alias("minutes_since_start"),
        (col("elapsed_minutes") - minutes).alias("drift_minutes"),
    )


def build_status_transitions(silver: DataFrame) -> DataFrame:
    """Return each event with its previous status and whether it advances by exactly one stage.

    A shipment must begin at stage 1. Repeated, skipped, backward and unknown statuses are invalid
    transitions, as is a new ``CREATED`` event for a reused id.
    """
    transitions = (
        group_ordered_events(silver)
        .scan(before=previous_row("status", "delivery_progress"))
        .rows
    )
    is_valid_step = (
        col("delivery_progress") == zeroifnull("before.delivery_progress") + 1
    )
    return transitions.select(
        "event_id",
        "shipment_id",
        "event_timestamp",
        "status",
        "delivery_progress",
        col("before.status").alias("previous_status"),
        is_valid_step.alias("is_valid_step"),
    )


def build_event_states(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Map each timestamped event to a partial shipment state, including any ``extra_cols``."""
    return drop_nulls(events, "event_timestamp").select(
        "shipment_id",
        struct("delivery_progress", *EVENT_ORDER, "status").alias("furthest"),
        col("event_timestamp").alias("first_event_at"),
        col("event_timestamp").alias("last_event_at"),
        *extra_cols,
    )


def merge_states(states: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge states into one per shipment. The merge is order-independent and idempotent."""
    return states.groupBy("shipment_id").agg(
        F.max("furthest").alias("furthest"),
        F.min("first_event_at").alias("first_event_at"),
        F.max("last_event_at").alias("last_event_at"),
        *extra_aggs,
    )


def format_states(states: DataFrame) -> DataFrame:
    """Flatten merged states into the output schema and add ``is_active``."""
    flattened = states.select(
        "shipment_id",
        "furthest.status",
        "furthest.delivery_progress",
        "first_event_at",
        "last_event_at",
    )
    return flattened.withColumn("is_active", ~is_delivery())


def compute_current_states(silver: DataFrame) -> DataFrame:
    """Compute each shipment's furthest status, event time range, and whether it is undelivered.

    A later event at a lower stage never regresses the status. Within a stage, the latest is used.
    """
    return format_states(merge_states(build_event_states(silver)))


def compute_milestones(silver: DataFrame) -> DataFrame:
    """Find each shipment's first timestamp per stage. ``total_events`` includes null timestamps."""
    milestones = {
        f"{stage.lower()}_at": F.min(
            when(col("status") == stage, col("event_timestamp"))
        )
        for stage in STAGES
    }
    return silver.groupBy("shipment_id").agg(
        *(reached_at.alias(name) for name, reached_at in milestones.items()),
        sum(
            reached_at.isNull().cast("int") for reached_at in milestones.values()
        ).alias("missing_stages"),
        minutes_between(milestones["created_at"], milestones["delivered_at"]).alias(
            "delivery_minutes"
        ),
        count("*").alias("total_events"),
    )


def split_journeys(silver: DataFrame) -> DataFrame:
    """Sessionize each shipment id's events into journeys, starting a new one at each ``CREATED``.

    ``status_path`` has the form ``CREATED>PICKED_UP>LOST``, with consecutive duplicates collapsed.
    ``journeys_on_path`` counts journeys with the same path, distinguishing common and rare paths.
    """
    status = col("status")
    previous = col("before")
    is_start = previous.isNull() | (status == CREATED)
    transitions = group_ordered_events(silver).scan(before=previous_row("status"))
    events = transitions.number_runs("journey_no", is_start)
    is_change = is_start | (status != previous["status"])
    status_change = when(is_change, struct(*EVENT_ORDER, status.alias("path")))
    # Build paths per slice first, so no single task collects every event of a very long journey.
    segments = events.group_by_slice("piece", "journey_no").agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        count("*").alias("events"),
        _concat_paths(status_change).alias("path"),
        bool_or(is_delivery()).alias("is_delivered"),
    )
    path_segment = when(col("path").isNotNull(), struct("piece", "path"))
    journeys = segments.groupBy("shipment_id", "journey_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        _concat_paths(path_segment).alias("status_path"),
        bool_or("is_delivered").alias("is_delivered"),
    )
    journeys = materialize(journeys)
    path_counts = journeys.groupBy("status_path").agg(
        count("*").alias("journeys_on_path")
    )
    with_counts = skew_join(journeys, materialize(path_counts), ["status_path"])
    return with_counts.select(*journeys.columns, "journeys_on_path")


def find_overdue_shipments(silver: DataFrame) -> DataFrame:
    """Find undelivered shipments past their estimate, including time since their last report.

    The latest event with both elapsed and estimated minutes is extrapolated to the table's latest
    Kafka timestamp. This also catches shipments that stopped reporting while still on time.
    """
    overrun = col("elapsed_minutes").cast("long") - col("estimated_delivery_minutes")
    is_usable = col("event_timestamp").isNotNull() & overrun.isNotNull()
    report = struct(
        *EVENT_ORDER, "status", "warehouse", "driver_id", overrun.alias("excess")
    )
    minutes_since_report = greatest(
        whole_minutes_between("event_timestamp", latest_sent_at(silver)), lit(0)
    )
    return (
        silver.groupBy("shipment_id")
        .agg(
            F.max(when(is_usable, report)).alias("latest"),
            bool_or(is_delivery()).alias("is_delivered"),
        )
        .where(~col("is_delivered"))
        .select("shipment_id", "latest.*")
        .select(
            "shipment_id",
            "status",
            "warehouse",
            "driver_id",
            col("event_timestamp").alias("last_event_at"),
            minutes_since_report.alias("silent_minutes"),
            (col("excess") + minutes_since_report).alias("overdue_minutes"),
        )
        .where(col("overdue_minutes") > 0)
    )


def detect_temperature_excursions(
    silver: DataFrame, limits: RiskLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Detect periods when a shipment was too cold or too hot.

    The actual end lies between ``ended_at``, the last reading, and ``next_reading_at``, which is
    null for an ongoing excursion. Null and NaN readings are skipped and do not end an excursion.
    """
    temperature = col("temperature_c")
    risk = col("risk")
    readings = silver.where(temperature.isNotNull() & ~isnan(temperature))
    excursion_runs = (
        group_ordered_events(readings.withColumn("risk", limits.temperature_risk()))
        .scan(before=previous_row("risk"), after=next_row("event_timestamp"))
        .where(risk != NORMAL)
        .number_runs("excursion_no", ~risk.eqNullSafe(col("before.risk")))
    )
    extreme = when(risk == COLD_RISK, F.min(temperature)).otherwise(F.max(temperature))
    return excursion_runs.rows.groupBy("shipment_id", "excursion_no", "risk").agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        next_time_after_run("after.event_timestamp").alias("next_reading_at"),
        count("*").alias("readings"),
        extreme.alias("extreme_c"),
        (count_if("is_fragile") > 0).alias("is_fragile"),
    )


def _concat_paths(segment: Column) -> Column:
    """Collect and sort structs, joining their ``path`` fields with ``>``; null if there are none."""
    segments = sort_array(collect_list(segment))
    return when(size(segments) > 0, array_join(segments["path"], ">"))
