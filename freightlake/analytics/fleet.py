"""Vehicle utilisation and driver behaviour reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    row_number,
    substr,
    try_divide,
    when,
)

from freightlake.analytics.events import (
    filter_moving_events,
    next_time_after_run,
    group_ordered_events,
)
from freightlake.functions.clock import MICROS_PER_HOUR, hours_between, micros_between
from freightlake.functions.rules import DEFAULT_LIMITS, RiskLimits
from freightlake.operators.graphs import connected_components
from freightlake.operators.keyed import drop_nulls
from freightlake.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    sum_before,
)
from freightlake.operators.skew import skew_join
from freightlake.runtime.scratch import materialize
from freightlake.schema import PICKED_UP, STAGES


def rank_speeding_drivers(
    silver: DataFrame,
    top_n: int = 10,
    min_events: int = 5,
    limits: RiskLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the ``top_n`` drivers per warehouse by share of moving events over the speed limit.

    Only drivers with at least ``min_events`` moving events and one speeding event are ranked. Ties
    are broken by higher event count, then by smaller driver id.
    """
    speeding_count = count_if(col("vehicle_speed_kmh") > limits.max_speed_kmh)
    driver_stats = (
        drop_nulls(filter_moving_events(silver), "warehouse")
        .groupBy("warehouse", "driver_id")
        .agg(
            count("*").alias("moving_events"),
            speeding_count.alias("high_speed_events"),
            (speeding_count / count("*")).alias("high_speed_rate"),
            F.max("vehicle_speed_kmh").alias("top_speed_kmh"),
        )
        .where((col("moving_events") >= min_events) & (col("high_speed_events") > 0))
    )
    # Spark applies the top-N limit per task before the shuffle, so large warehouses stay cheap.
    rank_window = Window.partitionBy("warehouse").orderBy(
        desc("high_speed_rate"), desc("moving_events"), "driver_id"
    )
    rank = row_number().over(rank_window).alias("driver_rank")
    ranked = driver_stats.select(
        "warehouse", "driver_id", rank, *driver_stats.columns[2:]
    )
    return ranked.where(col("driver_rank") <= top_n)


def detect_refuels(
    silver: DataFrame, min_increase: int = 20, limits: RiskLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return readings where the fuel level rose by at least ``min_increase`` percentage points.

    A vehicle's readings are compared across all of its shipments. ``was_low`` is true when the
    previous fuel level was below the risk limit.
    """
    fuel_before = col("before.fuel_level_pct")
    refuels = (
        group_ordered_events(silver, "vehicle_id")
        .scan(before=previous_row("fuel_level_pct"))
        .where(col("fuel_level_pct").cast("long") - fuel_before >= min_increase)
        .scan(last_refuel=previous_row("event_timestamp"))
    )
    return refuels.rows.select(
        "event_id",
        "vehicle_id",
        "event_timestamp",
        fuel_before.alias("fuel_before"),
        col("fuel_level_pct").alias("fuel_after"),
        (fuel_before < limits.min_fuel_pct).alias("was_low"),
        hours_between("last_refuel.event_timestamp", "event_timestamp").alias(
            "hours_since_last"
        ),
    )


def compute_utilisation(silver: DataFrame) -> DataFrame:
    """Compute each vehicle's loaded time, counting overlaps once, and its peak concurrent loads.

    A load spans a shipment's first to last event on the vehicle, from pickup onwards.
    A sweep line over the interval endpoints avoids comparing loads pairwise.
    """
    is_picked_up = col("delivery_progress") > STAGES.index(PICKED_UP)
    load_intervals = (
        drop_nulls(silver, "vehicle_id", "event_timestamp")
        .where(is_picked_up)
        .groupBy("vehicle_id", "shipment_id")
        .agg(array(F.min("event_timestamp"), F.max("event_timestamp")).alias("ends"))
    )
    load_changes = materialize(
        load_intervals.select("vehicle_id", posexplode("ends").alias("is_end", "at"))
        .groupBy("vehicle_id", "at")
        .agg(
            F.sum(1 - col("is_end")).alias("loaded"), F.sum("is_end").alias("unloaded")
        )
    )
    sweep = OrderedGroups.of(load_changes, ["vehicle_id"], ["at"]).scan(
        carried=sum_before(col("loaded") - col("unloaded")), before=previous_row("at")
    )
    was_empty = col("carried") == 0
    busy_micros = F.sum(when(was_empty, 0).otherwise(micros_between("before.at", "at")))
    return sweep.rows.groupBy("vehicle_id").agg(
        F.sum("loaded").alias("loads"),
        count_if(was_empty).alias("busy_periods"),
        (busy_micros / MICROS_PER_HOUR).alias("busy_hours"),
        F.max(col("carried") + col("loaded")).alias("peak_loads"),
        try_divide(busy_micros, micros_between(F.min("at"), F.max("at"))).alias(
            "utilisation"
        ),
    )


def build_driver_history(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of driver assignments, which the vehicle dimension lacks.

    Each driver change starts a new version, even a change back to an earlier driver. A vehicle's
    validity intervals are contiguous, and the current version has a null ``valid_to``.
    """
    driver_runs = (
        group_ordered_events(drop_nulls(silver, "driver_id"), "vehicle_id")
        .scan(before=previous_row("driver_id"), after=next_row("event_timestamp"))
        .number_runs(
            "version_no", ~col("driver_id").eqNullSafe(col("before.driver_id"))
        )
    )
    valid_to = next_time_after_run("after.event_timestamp")
    return driver_runs.rows.groupBy("vehicle_id", "version_no", "driver_id").agg(
        F.min("event_timestamp").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        count("*").alias("events"),
    )


def find_fleet_pools(silver: DataFrame) -> DataFrame:
    """Group drivers and vehicles into pools, the connected components of their assignments.

    Each pool is identified by its smallest driver id. Rows with an empty id are ignored.
    """
    assignments = silver.where((col("driver_id") != "") & (col("vehicle_id") != ""))
    # Prefix node ids so that a driver and a vehicle with the same id do not collide.
    edges = assignments.select(
        concat(lit("d"), "driver_id").alias("a"),
        concat(lit("v"), "vehicle_id").alias("b"),
    )
    members = materialize(connected_components(edges))
    is_driver = col("node").startswith("d")
    member_id = substr("node", lit(2))
    pool_stats = members.groupBy("component").agg(
        F.min(when(is_driver, member_id)).alias("pool_id"),
        count_if(is_driver).alias("pool_drivers"),
        count_if(~is_driver).alias("pool_vehicles"),
    )
    return skew_join(members, pool_stats, ["component"]).select(
        when(is_driver, "driver").otherwise("vehicle").alias("member_type"),
        member_id.alias("member_id"),
        "pool_id",
        "pool_drivers",
        "pool_vehicles",
    )
