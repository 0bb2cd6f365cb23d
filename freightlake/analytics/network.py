"""Lane performance, routing, delay propagation and delivery probability reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    posexplode,
    struct,
    try_divide,
    when,
)

from freightlake.analytics.events import group_ordered_events
from freightlake.functions.clock import to_micros, micros_between
from freightlake.functions.rules import is_delivery
from freightlake.operators.asof import asof_join
from freightlake.operators.graphs import find_roots, shortest_paths
from freightlake.operators.keyed import drop_nulls
from freightlake.operators.markov import solve_absorbing_chain
from freightlake.operators.ordered import next_row
from freightlake.operators.quantiles import lower_quantile, quantile, rank_values
from freightlake.operators.skew import skew_join
from freightlake.runtime.scratch import materialize
from freightlake.schema import DELIVERED, EVENT_ORDER

_LANE_KEYS = ["warehouse", "destination"]


def compute_lane_performance(silver: DataFrame) -> DataFrame:
    """Compute each lane's on-time rate, median delivery time and estimate error.

    A lane is a (warehouse, destination) pair. Only each shipment's first delivery is used.
    A delivery with a null ``is_delayed`` counts as neither on time nor late, and
    ``avg_overrun_minutes`` is negative for a lane that is faster than estimated.
    """
    outcome_cols = (
        *_LANE_KEYS,
        "is_delayed",
        "elapsed_minutes",
        "estimated_delivery_minutes",
    )
    nulls_last_key = col("event_timestamp").isNull().alias("is_untimed")
    deliveries = (
        silver.where(is_delivery())
        .groupBy("shipment_id")
        .agg(F.min(struct(nulls_last_key, *EVENT_ORDER, *outcome_cols)).alias("first"))
        .select("first.*")
    )
    overrun = col("elapsed_minutes").cast("long") - col("estimated_delivery_minutes")
    ranked = rank_values(
        drop_nulls(deliveries, *_LANE_KEYS),
        _LANE_KEYS,
        "elapsed_minutes",
        count("*").alias("deliveries"),
        count_if(~col("is_delayed")).alias("on_time"),
        count_if("is_delayed").alias("late"),
        F.sum(overrun).alias("overrun"),
        count(overrun).alias("overruns"),
    )
    on_time, late = F.sum("on_time"), F.sum("late")
    return ranked.groupBy(*_LANE_KEYS).agg(
        F.sum("deliveries").alias("deliveries"),
        on_time.alias("on_time"),
        late.alias("late"),
        try_divide(on_time, on_time + late).alias("on_time_rate"),
        quantile("elapsed_minutes", 0.5).alias("median_minutes"),
        try_divide(F.sum("overrun"), F.sum("overruns")).alias("avg_overrun_minutes"),
    )


def find_fastest_routes(silver: DataFrame) -> DataFrame:
    """Find shortest paths from each warehouse to all reachable destinations by median lane time.

    A route may transfer at any destination that is also a warehouse. ``direct_minutes`` is the
    direct lane's time, if one exists; compare it with ``total_minutes`` to get the time saved.
    """
    has_distinct_endpoints = col("warehouse") != col("destination")
    trips = silver.where(
        is_delivery() & has_distinct_endpoints & (col("elapsed_minutes") > 0)
    )
    lanes = materialize(
        rank_values(trips, _LANE_KEYS, "elapsed_minutes")
        .groupBy(*_LANE_KEYS)
        .agg(lower_quantile("elapsed_minutes", 0.5).cast("long"))
        .toDF("source", "target", "cost")
    )
    direct_lanes = lanes.toDF("origin", "destination", "direct_minutes")
    routes = shortest_paths(lanes).toDF(
        "origin", "destination", "total_minutes", "legs"
    )
    return routes.join(direct_lanes, ["origin", "destination"], "left")


def trace_delay_propagation(
    silver: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Trace each late delivery to the root of its delay chain.

    Its parent is the latest prior late delivery by the same driver or vehicle within ``lookback``.
    """
    late_deliveries = materialize(
        drop_nulls(silver, "event_timestamp")
        .where(is_delivery() & col("is_delayed"))
        .select(*EVENT_ORDER, "shipment_id", "driver_id", "vehicle_id")
        .hint("rebalance")
    )
    join_keys = ["kind", "resource"]
    exploded_resources = posexplode(array("driver_id", "vehicle_id")).alias(*join_keys)
    resource_events = late_deliveries.select(
        *EVENT_ORDER, "shipment_id", exploded_resources
    )
    with_previous = asof_join(
        resource_events,
        resource_events.drop("shipment_id"),
        join_keys,
        row_time="event_timestamp",
        candidate_time="event_timestamp",
        tie_break="event_id",
        strict=True,
        name="before",
    )
    gap_micros = micros_between("before.event_timestamp", "event_timestamp")
    parent_candidate = when(gap_micros <= to_micros(lookback), col("before"))
    parents = materialize(
        with_previous.groupBy(col("event_id").alias("node"), "shipment_id").agg(
            F.max(parent_candidate)["event_id"].alias("parent")
        )
    )
    roots = find_roots(parents)
    chain_sizes = roots.groupBy("root").agg(count("*").alias("root_deliveries"))
    return parents.join(skew_join(roots, chain_sizes, ["root"]), "node").select(
        col("node").alias("event_id"),
        "shipment_id",
        col("parent").alias("parent_event_id"),
        col("root").alias("root_event_id"),
        "depth",
        "root_deliveries",
    )


def compute_delivery_probabilities(silver: DataFrame) -> DataFrame:
    """Compute the probability of eventual delivery per status using an absorbing Markov chain.

    Transition probabilities come from observed events: each transitions to its shipment's next
    status, or to a terminal undelivered state if it is the last. ``expected_moves`` is the
    expected number of transitions until delivery or that terminal state.
    """
    events = group_ordered_events(silver).scan(after=next_row("status")).rows
    transition_counts = (
        events.where(~is_delivery())
        .groupBy(col("status").alias("state"), col("after.status").alias("next_state"))
        .agg(count("*").alias("moves"))
    )
    probabilities = solve_absorbing_chain(transition_counts, goal=DELIVERED)
    return probabilities.withColumnsRenamed(
        {"state": "status", "goal_probability": "delivery_probability"}
    )
