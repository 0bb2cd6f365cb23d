"""The Gold star schema: the shipment events fact table and its dimensions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, zeroifnull

from freightlake.functions.clock import utc_date
from freightlake.operators.skew import skew_join
from freightlake.plans.dimensions import (
    DATE,
    DIMENSIONS,
    ENTITIES,
    Dimension,
    union_entity_dimensions,
    with_calendar,
)
from freightlake.plans.lakehouse import EVENT_LAYOUT, Lakehouse
from freightlake.plans.silver import ingested_after
from freightlake.runtime.scratch import materialize
from freightlake.runtime.session import run_concurrently
from freightlake.schema import LINEAGE
from freightlake.sources.datasets import STAR, Inputs
from freightlake.sources.tables import KeyedTable

DateMatch = Literal["hour", "day"]

FACT = "fact_shipment_events"

# Columns copied from Silver to the fact table, in addition to the event and shipment ids.
FACT_MEASURES = (
    "temperature_c",
    "vehicle_speed_kmh",
    "fuel_level_pct",
    "is_fragile",
    "estimated_delivery_minutes",
    "elapsed_minutes",
    "is_delayed",
    "event_timestamp",
    "fuel_risk",
    "speed_risk",
    "temperature_risk",
)


@dataclass(frozen=True)
class Star:
    """The fact and dimension DataFrames of a star schema."""

    fact: DataFrame
    members: Mapping[Dimension, DataFrame]

    @classmethod
    def read(cls, lake: Lakehouse) -> "Star":
        """Read the star schema from the lakehouse."""
        return cls(
            fact_table(lake).read(), {d: d.table(lake).read() for d in DIMENSIONS}
        )

    @classmethod
    def inherited(cls, spark: SparkSession, inputs: Inputs) -> "Star":
        """Read an externally written, possibly corrupt star schema from the input datasets."""
        dim_dfs = {
            dimension: STAR[dimension.name].read(spark, inputs)
            for dimension in DIMENSIONS
        }
        return cls(STAR["fact_events"].read(spark, inputs), dim_dfs)

    def follow_keys(self, *dimensions: Dimension) -> DataFrame:
        """Left join the fact table to the given dimensions, preserving every event."""
        df = self.fact
        for dimension in dimensions:
            joined = skew_join(
                df, self.members[dimension], [dimension.key], "left", self.fact
            )
            df = joined.select(*df.columns, *dimension.columns)
        return df


def fact_table(lake: Lakehouse) -> KeyedTable:
    """Return the Gold fact table."""
    return lake.gold(FACT, EVENT_LAYOUT)


def build_fact(
    events: DataFrame, key_overrides: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Build one fact row per event, with a null key for any missing dimension member.

    ``key_overrides`` holds the members whose surrogate key differs from the default.
    """
    df = with_calendar(events)
    keys = {dimension.key: dimension.usual_key() for dimension in DIMENSIONS}
    for dimension, members in key_overrides.items():
        df = skew_join(df, materialize(members), dimension.columns, "left")
        keys[dimension.key] = coalesce(dimension.key, dimension.usual_key())
    return df.withColumns(keys).select("event_id", "shipment_id", *keys, *FACT_MEASURES)


def match_by_day(events: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Join events to the date dimension on date alone, giving one row per matching hour.

    This reproduces the figures of legacy reports, whose join to the hourly dimension fans out
    and counts an event up to 24 times. An event with a null timestamp appears once.
    """
    dated = events.drop(DATE.key).withColumn("event_date", utc_date("event_timestamp"))
    return skew_join(dated, dim_date, ["event_date"], "left")


def write_star(
    lake: Lakehouse,
    events: DataFrame,
    date_match: DateMatch = "hour",
    progress: str | None = None,
    by_day: bool = False,
) -> None:
    """Rebuild all seven tables from ``events`` and record ``progress`` on the fact table.

    Dimensions are written first, so the fact table never references an unwritten key.
    ``date_match="day"`` applies :func:`match_by_day` to the fact rows. Each table scans its own
    columns of ``events``, so pass a persisted table. Set ``by_day`` if it is already partitioned by
    day, like the lakehouse's Silver, so the fact table can reuse that layout without a shuffle.
    """
    enriched = with_calendar(events)
    key_overrides = _store_dimensions(
        lake, lambda d, table: table.replace(d.members(enriched))
    )
    fact = build_fact(events, key_overrides)
    if date_match == "day":
        fact = match_by_day(fact, DATE.table(lake).read()).select(*fact.columns)
    is_joined = bool(key_overrides) or date_match == "day"
    fact_table(lake).replace(fact, progress, by_day=by_day and not is_joined)


def update_star(
    lake: Lakehouse, events: DataFrame, progress: str | None = None
) -> None:
    """Upsert new and corrected events, preserving existing dimension members and their keys."""
    events = materialize(events.drop(*LINEAGE.names, "event_time"))
    enriched = with_calendar(events)

    def upsert_members(dimension: Dimension, table: KeyedTable) -> None:
        table.merge(dimension.members(enriched, table.read()))

    fact = build_fact(events, _store_dimensions(lake, upsert_members))
    fact_table(lake).merge(fact, progress=progress)


def catch_up_star(lake: Lakehouse) -> None:
    """Incrementally load the Silver rows ingested since the star schema was last updated.

    The fact table tracks its own high-water mark, so no rows are missed if a run fails between the
    Silver and Gold writes. Without a high-water mark, the star schema is rebuilt. Changes to
    earlier rows, such as from new risk thresholds, require :func:`write_star`.
    """
    watermark = fact_table(lake).progress()
    target = lake.silver.progress()
    if watermark is None or target is None:
        write_star(lake, lake.silver.read(), progress=target, by_day=True)
    else:
        update_star(
            lake, ingested_after(lake.silver.read(), watermark), progress=target
        )


def compare_surrogate_keys(before: DataFrame, after: Star) -> DataFrame:
    """Return each entity's surrogate key before and after an update, with its fact row count."""
    old = before.withColumnRenamed("member_sk", "sk_before")
    new = union_entity_dimensions(after.members).withColumnRenamed(
        "member_sk", "sk_after"
    )
    keys = after.fact.select([col(d.key).alias(d.name) for d in ENTITIES])
    usage = (
        keys.unpivot([], None, "dimension", "sk_after")
        .groupBy("dimension", "sk_after")
        .count()
    )
    return (
        new.join(old, ["dimension", "member"], "left")
        .join(usage, ["dimension", "sk_after"], "left")
        .select(
            "dimension",
            "member",
            col("sk_before").isNull().alias("is_new"),
            "sk_before",
            "sk_after",
            zeroifnull("count").alias("fact_rows"),
        )
    )


def _store_dimensions(
    lake: Lakehouse, write_fn: Callable[[Dimension, KeyedTable], None]
) -> dict[Dimension, DataFrame]:
    """Write all dimensions concurrently and return any members with non-default surrogate keys."""

    def write_dimension(dimension: Dimension) -> DataFrame | None:
        table = dimension.table(lake)
        write_fn(dimension, table)
        key_overrides = dimension.displaced(table.read())
        return None if key_overrides.isEmpty() else key_overrides

    results = zip(
        DIMENSIONS,
        run_concurrently(lake.spark, write_dimension, DIMENSIONS),
        strict=True,
    )
    return {dimension: members for dimension, members in results if members is not None}
