"""The five KPI marts.

Except for the distinct shipment counts, all measures aggregate over events, regardless of their
names: a shipment reported as delivered twice adds two to ``delivered_shipments``, and ``avg_speed``
includes stationary vehicles. Each mart excludes events whose first grouping key is null.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from freightlake.functions.clock import utc_date
from freightlake.functions.rules import HIGH_SPEED, LOW_FUEL, is_delivery
from freightlake.operators.keyed import (
    collect_distinct_strings,
    drop_nulls,
    union_all,
    upsert,
)
from freightlake.operators.skew import skew_join
from freightlake.plans import star
from freightlake.plans.dimensions import (
    DATE,
    DRIVER,
    STATUS,
    VEHICLE,
    WAREHOUSE,
    Dimension,
    with_calendar,
)
from freightlake.plans.lakehouse import Lakehouse
from freightlake.runtime.scratch import materialize
from freightlake.runtime.session import run_concurrently
from freightlake.sources.tables import KeyedTable, Layout

# Builds an aggregate expression from a per-event weight column.
Measure = Callable[[Column], Column]


def _count_shipments(_weight: Column) -> Column:
    return count_distinct("shipment_id")


def _count_events(condition: Callable[[], Column] = lambda: lit(True)) -> Measure:
    return lambda weight: F.sum(when(condition(), weight).otherwise(0))


def _weighted_mean(column: str) -> Measure:
    def compute_mean(weight: Column) -> Column:
        value = col(column).cast("long")
        return F.sum(value * weight) / F.sum(when(value.isNotNull(), weight))

    return compute_mean


@dataclass(frozen=True)
class Mart:
    """A data mart, defined by its grouping columns and measures.

    Events are grouped by ``keys`` and the descriptive attributes in ``details``, all of which are
    columns of ``dimension``. ``also_reads`` lists other dimensions whose columns the measures use.
    """

    name: str
    dimension: Dimension
    keys: tuple[str, ...]
    measures: Mapping[str, Measure]
    details: tuple[str, ...] = ()
    also_reads: tuple[Dimension, ...] = ()

    def table(self, lake: Lakehouse) -> KeyedTable:
        """Return the mart's Gold table."""
        return lake.gold(self.name, Layout(self.keys))

    def from_events(self, events: DataFrame) -> DataFrame:
        """Compute the mart directly from Silver rows."""
        keyed_events = drop_nulls(with_calendar(events), self.keys[0])
        return keyed_events.groupBy(*self.keys, *self.details).agg(*self._aggregates())

    def from_star(self, gold: star.Star) -> DataFrame:
        """Compute the mart from the fact and dimension tables."""
        group_columns = (*self.keys, *self.details)
        join_key = self.dimension.key
        facts = drop_nulls(gold.follow_keys(*self.also_reads), join_key)
        members = gold.members[self.dimension]
        if group_columns != self.dimension.columns:
            return (
                skew_join(facts, members, [join_key])
                .groupBy(*group_columns)
                .agg(*self._aggregates())
            )
        # The mart has the same grain as the dimension, so aggregate before joining.
        totals = facts.groupBy(join_key).agg(*self._aggregates())
        return totals.join(members, join_key).select(*group_columns, *self.measures)

    def long_form(self, df: DataFrame) -> DataFrame:
        """Unpivot the mart to one row per group and measure, so that all marts can be unioned."""
        group_key = concat_ws(":", *(col(key).cast("string") for key in self.keys))
        id_columns = [lit(self.name).alias("mart"), group_key.alias("group_key")]
        return df.unpivot(id_columns, list(self.measures), "measure", "measure_value")

    def _aggregates(self) -> list[Column]:
        return [measure(lit(1)).alias(name) for name, measure in self.measures.items()]


_count_deliveries = _count_events(is_delivery)
_count_delays = _count_events(lambda: col("is_delayed"))

# The marts' names, grouping keys and measures, with columns in their published order.
WAREHOUSE_KPI = Mart(
    "warehouse_kpi",
    WAREHOUSE,
    keys=("warehouse",),
    measures={
        "total_shipments": _count_shipments,
        "delivered_shipments": _count_deliveries,
        "delayed_events": _count_delays,
        "avg_elapsed_minutes": _weighted_mean("elapsed_minutes"),
    },
    also_reads=(STATUS,),
)
DRIVER_KPI = Mart(
    "driver_kpi",
    DRIVER,
    keys=("driver_id",),
    measures={
        "shipments_handled": _count_shipments,
        "completed_deliveries": _count_deliveries,
        "avg_speed": _weighted_mean("vehicle_speed_kmh"),
        "avg_fuel": _weighted_mean("fuel_level_pct"),
    },
    also_reads=(STATUS,),
)
VEHICLE_KPI = Mart(
    "vehicle_kpi",
    VEHICLE,
    keys=("vehicle_id",),
    measures={
        "avg_fuel": _weighted_mean("fuel_level_pct"),
        "low_fuel_events": _count_events(lambda: col("fuel_risk") == LOW_FUEL),
        "high_speed_events": _count_events(lambda: col("speed_risk") == HIGH_SPEED),
    },
)
STATUS_KPI = Mart(
    "status_kpi",
    STATUS,
    keys=("status", "delivery_progress"),
    measures={"total_events": _count_events(), "total_shipments": _count_shipments},
)
DAILY_KPI = Mart(
    "daily_kpi",
    DATE,
    keys=("event_date",),
    details=("year", "month", "day"),
    measures={
        "total_events": _count_events(),
        "total_shipments": _count_shipments,
        "delayed_events": _count_delays,
    },
)

MARTS = (WAREHOUSE_KPI, DRIVER_KPI, VEHICLE_KPI, STATUS_KPI, DAILY_KPI)


def write_marts(lake: Lakehouse) -> None:
    """Rebuild and overwrite all five marts from the stored star schema."""
    gold = star.Star.read(lake)
    run_concurrently(
        lake.spark, lambda mart: mart.table(lake).replace(mart.from_star(gold)), MARTS
    )


def compare_date_matches(events: DataFrame) -> DataFrame:
    """Compute every mart measure without (``once_value``) and with (``day_match_value``) fan-out.

    The latter reproduces the result of :func:`~freightlake.plans.star.match_by_day`. Events are
    weighted by the number of active hours in their day instead of being duplicated up to 24 times.
    """
    date_members = DATE.members(with_calendar(events))
    active_hours = materialize(
        date_members.groupBy("event_date").agg(count("*").alias("active_hours"))
    )
    weighted = skew_join(with_calendar(events), active_hours, ["event_date"], "left")

    def build_measure_pair(measure: Measure) -> Column:
        pair = struct(measure(lit(1)), measure(coalesce("active_hours", lit(1))))
        # Casting all measures to the same type preserves null means when they are unpivoted.
        return pair.cast("struct<once_value: double, day_match_value: double>")

    def compare_measures(mart: Mart) -> DataFrame:
        grouped = drop_nulls(weighted, mart.keys[0]).groupBy(*mart.keys)
        aggregated = grouped.agg(
            *(
                build_measure_pair(mart.measures[name]).alias(name)
                for name in mart.measures
            )
        )
        return mart.long_form(aggregated).select(
            "mart", "group_key", "measure", "measure_value.*"
        )

    return union_all(compare_measures(mart) for mart in MARTS)


def merge_and_restate_days(lake: Lakehouse, events: DataFrame) -> list[str]:
    """Merge refined events into Silver and recompute only the affected days of the daily mart.

    Returns the affected days: those of the incoming events and of the rows they replace. The mart
    is updated first, because a rerun after the Silver merge could not recover an event's old date.
    """
    columns = ["event_id", "shipment_id", "event_timestamp", "is_delayed"]
    changes = materialize(events.select(*columns))
    replaced = lake.silver.read().join(changes, "event_id", "left_semi")
    event_date = utc_date("event_timestamp").alias("event_date")
    affected_dates = materialize(
        changes.select(event_date).union(replaced.select(event_date)).distinct()
    )
    days = collect_distinct_strings(affected_dates, "event_date")

    merged_events = upsert(
        lake.silver.read(days).select(*columns), changes, ["event_id"]
    )
    DAILY_KPI.table(lake).merge(
        DAILY_KPI.from_events(merged_events), remove=affected_dates
    )
    lake.silver.merge(events)
    return days
