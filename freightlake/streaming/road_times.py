"""Transit times from pickup to delivery."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode, when
from pyspark.sql.streaming import StreamingQuery

from freightlake.functions.clock import (
    to_micros,
    micros_between,
    minutes_between,
    utc_date,
)
from freightlake.functions.rules import is_delivery
from freightlake.operators.asof import asof_join
from freightlake.operators.keyed import collect_distinct_strings, drop_nulls
from freightlake.operators.skew import skew_join
from freightlake.plans.lakehouse import Lakehouse
from freightlake.runtime.scratch import materialize
from freightlake.schema import DELIVERED, PICKED_UP
from freightlake.sources.folders import KeyedFolder
from freightlake.sources.tables import BatchId, Layout
from freightlake.streaming.runner import start_stream

DEFAULT_MAX_TRIP_DURATION = timedelta(hours=48)

_PICKUP_COLUMNS = ("pickup_event_id", "shipment_id", "picked_up_at")
_DELIVERY_COLUMNS = ("delivery_event_id", "shipment_id", "delivered_at")


def road_times(lake: Lakehouse) -> KeyedFolder:
    """Return the table updated by :func:`maintain_road_times`."""
    return lake.side_table(
        "road_times", Layout(_DELIVERY_COLUMNS, day_of="delivered_at")
    )


def match_pickups(
    deliveries: DataFrame, pickups: DataFrame, max_trip_duration: timedelta
) -> DataFrame:
    """As-of join each delivery to its shipment's latest pickup within ``max_trip_duration``."""
    matched_df = asof_join(
        deliveries,
        pickups,
        ["shipment_id"],
        row_time="delivered_at",
        candidate_time="picked_up_at",
        tie_break="pickup_event_id",
        name="pickup",
    )
    trip_micros = micros_between("pickup.picked_up_at", "delivered_at")
    pickup = when(trip_micros <= to_micros(max_trip_duration), col("pickup"))
    return matched_df.select(
        *_DELIVERY_COLUMNS,
        pickup["pickup_event_id"].alias("pickup_event_id"),
        pickup["picked_up_at"].alias("picked_up_at"),
        minutes_between(pickup["picked_up_at"], "delivered_at").alias("road_minutes"),
    )


def maintain_road_times(
    silver: DataFrame,
    lake: Lakehouse,
    every: str | None = None,
    max_trip_duration: timedelta = DEFAULT_MAX_TRIP_DURATION,
) -> StreamingQuery:
    """Match each streamed delivery to its pickup, regardless of arrival order or lateness.

    A stream-stream join would pair every pickup of a reused ID with every delivery, and could not
    update a match. Instead, each batch rematches the stored deliveries it may affect: those with
    the same shipment IDs, in the day partitions around its events.
    """
    road_times_table = road_times(lake)
    pickups_table = lake.side_table(
        "pickups", Layout(_PICKUP_COLUMNS, day_of="picked_up_at")
    )
    max_trip_days = ceil(max_trip_duration / timedelta(days=1))

    def upsert_matches(batch_df: DataFrame, _batch_id: BatchId) -> None:
        events = materialize(batch_df)
        deliveries = events.where(is_delivery()).drop("status").toDF(*_DELIVERY_COLUMNS)
        pickups = events.where(~is_delivery()).drop("status").toDF(*_PICKUP_COLUMNS)
        pickups_table.merge(pickups)
        if road_times_table.exists():
            affected_df = _read_match_candidates(
                road_times_table, events, 0, max_trip_days
            ).select(*_DELIVERY_COLUMNS)
            deliveries = materialize(deliveries.union(affected_df).distinct())
            pickups = materialize(
                _read_match_candidates(
                    pickups_table, events, max_trip_days, max_trip_days
                )
            )
        road_times_table.merge(match_pickups(deliveries, pickups, max_trip_duration))

    trip_events = drop_nulls(silver, "event_timestamp").where(
        col("status").isin(PICKED_UP, DELIVERED)
    )
    projected_df = trip_events.select(
        "event_id", "shipment_id", "event_timestamp", "status"
    )
    return start_stream(
        projected_df, lake.checkpoint("road_times"), upsert_matches, every
    )


def _read_match_candidates(
    table: KeyedFolder, events: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Read rows for the shipments in ``events`` from the day partitions around the event dates."""
    event_date = utc_date("event_timestamp")
    candidate_dates = array(
        *(
            date_add(event_date, offset)
            for offset in range(-days_before, days_after + 1)
        )
    )
    existing_df = table.read(collect_distinct_strings(events, explode(candidate_dates)))
    return skew_join(
        existing_df,
        events.select("shipment_id").distinct(),
        ["shipment_id"],
        "left_semi",
    )
