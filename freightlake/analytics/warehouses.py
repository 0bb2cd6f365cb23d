"""Warehouse throughput and bottleneck reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    grouping_id,
    inline,
    lag,
    least,
    lit,
    posexplode,
    product,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from freightlake.analytics.events import group_ordered_events
from freightlake.functions.clock import (
    MICROS_PER_MINUTE,
    micros_between,
    utc_date,
    week_start,
)
from freightlake.functions.rules import (
    COLD_RISK,
    HEAT_RISK,
    HIGH_SPEED,
    LOW_FUEL,
    is_delivery,
)
from freightlake.operators.keyed import drop_nulls, union_all
from freightlake.operators.ordered import next_row
from freightlake.operators.quantiles import OCCURRENCES, quantile, rank_values
from freightlake.runtime.scratch import materialize
from freightlake.schema import EVENT_ORDER, STAGES

_DAYS_PER_WEEK = 7


def compute_dwell_times(silver: DataFrame) -> DataFrame:
    """Compute dwell times per status transition, attributed to the earlier event's warehouse.

    Each pair of consecutive events in a shipment is a transition, regardless of status. The median
    and the 90th percentile are exact.
    """
    events = (
        group_ordered_events(silver)
        .scan(after=next_row("status", "event_timestamp"))
        .rows
    )
    transitions = drop_nulls(events, "warehouse", "after").select(
        "warehouse",
        col("status").alias("from_status"),
        col("after.status").alias("to_status"),
        micros_between("event_timestamp", "after.event_timestamp").alias("wait"),
    )
    group_keys = ["warehouse", "from_status", "to_status"]
    step_count = F.sum(OCCURRENCES)
    # Sum as decimal because a floating-point sum depends on row order.
    total_wait = F.sum(col("wait").cast("decimal(19)") * col(OCCURRENCES)).cast(
        "double"
    )
    return (
        rank_values(transitions, group_keys, "wait")
        .groupBy(*group_keys)
        .agg(
            step_count.alias("step_count"),
            (total_wait / step_count / MICROS_PER_MINUTE).alias("avg_minutes"),
            (quantile("wait", 0.5) / MICROS_PER_MINUTE).alias("median_minutes"),
            (quantile("wait", 0.9) / MICROS_PER_MINUTE).alias("p90_minutes"),
        )
    )


def compute_delivery_funnel(silver: DataFrame) -> DataFrame:
    """Compute the delivery funnel per warehouse and weekly cohort. Skipped stages count as reached.

    A shipment's cohort is the warehouse and week of its first event. ``stopped`` counts shipments
    that did not progress past a stage, and ``conversion`` is the conversion rate from the previous
    stage.
    """
    max_stage = col("furthest")
    shipments = _aggregate_with_first_event(
        silver, F.max("delivery_progress").alias("furthest")
    )

    def build_stage_metrics(stage: int) -> Column:
        reached = count_if(max_stage >= stage)
        reached_previous = count_if(max_stage >= stage - 1) if stage > 1 else count("*")
        return struct(
            lit(stage).alias("stage"),
            reached.alias("reached"),
            count_if(max_stage == stage).alias("stopped"),
            try_divide(reached, reached_previous).alias("conversion"),
        )

    cohorts = shipments.groupBy(
        "warehouse", week_start("first_event_at").alias("week_start")
    ).agg(
        array(
            *(build_stage_metrics(stage) for stage in range(1, len(STAGES) + 1))
        ).alias("stages")
    )
    return cohorts.select("warehouse", "week_start", inline("stages"))


def compute_daily_backlog(silver: DataFrame) -> DataFrame:
    """Compute each warehouse's end-of-day backlog for every date any shipment opened or closed.

    A shipment opens with its first event, at that event's warehouse, and closes permanently with
    its first delivery.
    """
    delivered_at = F.min(when(is_delivery(), col("event_timestamp"))).alias(
        "delivered_at"
    )
    backlog_changes = _aggregate_with_first_event(silver, delivered_at).select(
        "warehouse",
        posexplode(array("first_event_at", "delivered_at")).alias("closes", "moved_at"),
    )
    daily_counts = materialize(
        drop_nulls(backlog_changes, "moved_at")
        .groupBy("warehouse", utc_date("moved_at").alias("event_date"))
        .agg(F.sum(1 - col("closes")).alias("opened"), F.sum("closes").alias("closed"))
    )
    # The grain is now one row per warehouse and day, so group size is bounded by the date count.
    calendar = daily_counts.agg(collect_set("event_date")).scalar()
    warehouses = (
        daily_counts.select("warehouse").distinct().withColumn("calendar", calendar)
    )
    date_spine = warehouses.select("warehouse", explode("calendar").alias("event_date"))
    cumulative_window = Window.partitionBy("warehouse").orderBy("event_date")
    return (
        union_all([daily_counts, date_spine])
        .groupBy("warehouse", "event_date")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in ("opened", "closed")))
        .withColumn(
            "open_at_end", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def compute_delay_onset(silver: DataFrame) -> DataFrame:
    """Count shipments by status at their first delay, and how many went on to be delivered.

    Each shipment is counted once, under the warehouse of its first delayed event.
    """
    delayed_event = when(col("is_delayed"), struct(*EVENT_ORDER, "warehouse", "status"))
    shipments = (
        drop_nulls(silver, "event_timestamp")
        .where(col("is_delayed") | is_delivery())
        .groupBy("shipment_id")
        .agg(
            F.min(delayed_event).alias("onset"),
            F.max(when(is_delivery(), col("event_timestamp"))).alias(
                "last_delivered_at"
            ),
        )
    )
    onsets = (
        drop_nulls(shipments.select("onset.*", "last_delivered_at"), "warehouse")
        .groupBy("warehouse", "status")
        .agg(
            count("*").alias("shipments"),
            count_if(col("last_delivered_at") >= col("event_timestamp")).alias(
                "delivered"
            ),
        )
    )
    share = col("shipments") / F.sum("shipments").over(Window.partitionBy("warehouse"))
    return onsets.select(
        "warehouse",
        "status",
        "shipments",
        share.alias("share_of_warehouse"),
        "delivered",
    )


def estimate_survival_curve(silver: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the undelivered share per warehouse and elapsed hour.

    Undelivered shipments are right-censored: they count as at risk up to their last report.
    """
    minutes = col("elapsed_minutes")
    delivery_minutes = F.min(when(is_delivery(), minutes))
    observed_minutes = coalesce(delivery_minutes, F.max(minutes))
    observations = (
        drop_nulls(silver, "warehouse")
        .where(minutes >= 0)
        .groupBy("warehouse", "shipment_id")
        .agg(
            floor(observed_minutes / 60).cast("int").alias("elapsed_hour"),
            delivery_minutes.isNotNull().alias("is_delivered"),
        )
    )
    hourly_counts = observations.groupBy("warehouse", "elapsed_hour").agg(
        count_if("is_delivered").alias("delivered"),
        count_if(~col("is_delivered")).alias("censored"),
    )
    # Each window partition has only one row per hour, regardless of shipment volume.
    warehouse_window = Window.partitionBy("warehouse")
    exit_count = col("delivered") + col("censored")
    at_risk = F.sum(exit_count).over(warehouse_window.orderBy(desc("elapsed_hour")))
    survival_prob = product(1 - col("delivered") / col("at_risk"))
    return hourly_counts.withColumn("at_risk", at_risk).select(
        "warehouse",
        "elapsed_hour",
        "at_risk",
        "delivered",
        "censored",
        survival_prob.over(warehouse_window.orderBy("elapsed_hour")).alias(
            "undelivered_share"
        ),
    )


def build_risk_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of delay and risk counts by warehouse, destination and fragility.

    ``rolled_up`` is the grouping id, which distinguishes subtotals from nulls in the data. Its bit
    values are 4, 2 and 1 for the three dimensions, so 7 is the grand total. Distinct shipment
    counts are exact and non-additive.
    """
    dimensions = ["warehouse", "destination", "is_fragile"]
    risk_conditions = {
        "delayed_events": col("is_delayed"),
        "low_fuel_events": col("fuel_risk") == LOW_FUEL,
        "high_speed_events": col("speed_risk") == HIGH_SPEED,
        "cold_events": col("temperature_risk") == COLD_RISK,
        "heat_events": col("temperature_risk") == HEAT_RISK,
    }
    # Pre-aggregate by shipment because the cube expands each input row into eight.
    shipments = silver.groupBy(*dimensions, "shipment_id").agg(
        count("*").alias("total_events"),
        *(
            count_if(condition).alias(name)
            for name, condition in risk_conditions.items()
        ),
    )
    cube = shipments.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("total_events").alias("total_events"),
        count_distinct("shipment_id").alias("total_shipments"),
        *(F.sum(name).alias(name) for name in risk_conditions),
    )
    return cube.select(
        "rolled_up", *dimensions, "total_events", "total_shipments", *risk_conditions
    )


def compute_rolling_kpi(silver: DataFrame) -> DataFrame:
    """Compute each warehouse's volume and delay rate for the trailing and previous 7-day windows.

    A shipment is counted only on its first active day in a window, i.e. when its previous active
    day falls before the window. This turns the exact distinct count into a sum, so only small
    pre-aggregated totals are exploded across the dates they contribute to.
    """
    shipment_days = (
        drop_nulls(silver, "warehouse", "event_timestamp")
        .groupBy("warehouse", "shipment_id", utc_date("event_timestamp").alias("day"))
        .agg(count("*").alias("events"), count_if("is_delayed").alias("delayed"))
    )
    # Even a fallback shipment id now has only one row per warehouse and day, which limits skew.
    previous_day = lag("day").over(
        Window.partitionBy("warehouse", "shipment_id").orderBy("day")
    )
    totals = (
        shipment_days.withColumn(
            "gap", least(datediff("day", previous_day), lit(_DAYS_PER_WEEK))
        )
        .groupBy("warehouse", "day", "gap")
        .agg(
            count("*").alias("shipments"),
            *(F.sum(c).alias(c) for c in ("events", "delayed")),
        )
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    def delay_rate(condition: Column) -> Column:
        return try_divide(sum_if("delayed", condition), sum_if("events", condition))

    age = col("age")
    in_current_window = age < _DAYS_PER_WEEK
    return (
        totals.withColumn("age", explode(sequence(lit(0), lit(2 * _DAYS_PER_WEEK - 1))))
        .groupBy("warehouse", date_add("day", age).alias("event_date"))
        .agg(
            sum_if("events", in_current_window).alias("events_7d"),
            sum_if(
                "shipments", in_current_window & (age + col("gap") >= _DAYS_PER_WEEK)
            ).alias("shipments_7d"),
            delay_rate(in_current_window).alias("delay_rate_7d"),
            sum_if("events", ~in_current_window).alias("previous_events_7d"),
            delay_rate(~in_current_window).alias("previous_delay_rate_7d"),
            bool_or(age == 0).alias("has_events"),
        )
        .where("has_events")
        .drop("has_events")
    )


def _aggregate_with_first_event(silver: DataFrame, measure: Column) -> DataFrame:
    """Aggregate ``measure`` per shipment, along with its first event's timestamp and warehouse.

    Shipments whose first event has a null warehouse are dropped.
    """
    first_event = F.min(struct(*EVENT_ORDER, "warehouse"))
    shipments = (
        drop_nulls(silver, "event_timestamp")
        .groupBy("shipment_id")
        .agg(
            first_event["warehouse"].alias("warehouse"),
            first_event["event_timestamp"].alias("first_event_at"),
            measure,
        )
    )
    return drop_nulls(shipments, "warehouse")
