"""Streaming shipment state tracking.

Shipment state consists only of min and max aggregates, so out-of-order, duplicate and arbitrarily
late messages give the same result. State is stored in tables rather than Spark's state store. The
live table holds only in-progress shipments, and closed shipments are appended to an archive.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when
from pyspark.sql.types import IntegerType, StringType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from freightlake.analytics.lifecycle import (
    merge_states,
    format_states,
    build_event_states,
)
from freightlake.functions.rules import is_delivery, is_in_progress, is_valid
from freightlake.operators.keyed import drop_nulls, union_all
from freightlake.plans.bronze import decode_messages
from freightlake.plans.lakehouse import Lakehouse
from freightlake.plans.silver import enrich_events
from freightlake.runtime.scratch import materialize, scratch_scope
from freightlake.schema import CREATED, DELIVERED, SEND_ORDER, SILVER, extend
from freightlake.sources.folders import AppendFolder, KeyedFolder
from freightlake.sources.tables import BatchId, Layout
from freightlake.streaming.runner import start_stream

SILENT = "SILENT"

_TRACKING_COLUMNS = ("status", "driver_id", "vehicle_id", "warehouse", "destination")


def track_shipments(
    messages: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each batch into the shipment states and archive delivered shipments.

    A batch reads and rewrites only the live table. A late event for an archived shipment stays
    there until :func:`emit_closure_notices` archives it, and never reactivates the shipment.
    """
    return _SHIPMENT_STATE_TRACKER.follow(messages, lake, every)


def live_states(lake: Lakehouse) -> DataFrame:
    """Return the state of every shipment seen by :func:`track_shipments`, archived or not."""
    return format_states(merge_states(_SHIPMENT_STATE_TRACKER.all_states(lake)))


def emit_closure_notices(
    lake: Lakehouse, inactivity_timeout: timedelta = timedelta(hours=24)
) -> None:
    """Emit closure notices for delivered or inactive shipments, and archive the inactive ones.

    Call this once :func:`track_shipments` has caught up, or shipments with unread messages will
    appear inactive. Inactivity is measured by message send time, because scanner clocks can be
    hours ahead. One notice is emitted per delivered shipment, and one each time an undelivered
    shipment reaches ``inactivity_timeout``. A timed-out shipment returns to the live table if
    another message arrives. Failed calls are safe to retry.
    """
    live = _SHIPMENT_STATE_TRACKER.live(lake)
    last_heard_at = col("last_heard_at")
    if not live.exists():
        return
    with scratch_scope():
        states = _SHIPMENT_STATE_TRACKER.all_states(lake)
        now = timestamp_micros(
            lit(states.agg(unix_micros(F.max(last_heard_at))).first()[0] or 0)
        )
        is_inactive = last_heard_at <= now - lit(inactivity_timeout)
        shipments = _SHIPMENT_STATE_TRACKER.combine(states).select("*", "furthest.*")
        closed = shipments.where(is_delivery() | is_inactive)
        notices = closed.withColumn(
            "reason", when(is_delivery(), DELIVERED).otherwise(SILENT)
        )
        closure_notices_table(lake).append(
            _filter_new_notices(notices, lake), BatchId.unique()
        )

        _SHIPMENT_STATE_TRACKER.archive(lake).append(
            live.read().where(is_inactive), BatchId.unique()
        )
        live.replace(live.read().where(~is_inactive))


def closure_notices_table(lake: Lakehouse) -> AppendFolder:
    """Return the table written by :func:`emit_closure_notices`."""
    columns = extend(
        shipment_id=StringType(),
        reason=StringType(),
        status=StringType(),
        delivery_progress=IntegerType(),
        last_event_at=TimestampType(),
        last_heard_at=TimestampType(),
    )
    return lake.log("closure_notices", columns)


def track_open_shipments(
    messages: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of in-progress shipments, removing each as soon as it is delivered.

    Shipment ids are reused, so an id is reopened by a creation event later than all its deliveries,
    and by nothing else. Each batch looks up its ids in the archive to detect this. Inactivity never
    closes a shipment.
    """
    return _OPEN_SHIPMENTS_TRACKER.follow(messages, lake, every)


def open_shipments(lake: Lakehouse) -> DataFrame:
    """Return the latest state of each open shipment tracked by :func:`track_open_shipments`."""
    return _OPEN_SHIPMENTS_TRACKER.live_states(lake).select(
        "shipment_id",
        *(f"latest.{name}" for name in _TRACKING_COLUMNS),
        "created_at",
        col("latest.event_timestamp").alias("last_event_at"),
        "previous_delivery_at",
    )


@dataclass(frozen=True)
class _Tracker:
    """Maps events to states, merges them per shipment and archives those no longer open.

    Set ``can_reopen`` if a shipment's archived state is needed to determine whether it is open.
    """

    name: str
    states_of: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    is_open: Callable[[], Column]
    can_reopen: bool

    def live(self, lake: Lakehouse) -> KeyedFolder:
        return lake.side_table(self.name, Layout(("shipment_id",)))

    def archive(self, lake: Lakehouse) -> AppendFolder:
        return lake.log(f"{self.name}_archive", self._no_states(lake).schema)

    def live_states(self, lake: Lakehouse) -> DataFrame:
        return (
            self.live(lake).read()
            if self.live(lake).exists()
            else self._no_states(lake)
        )

    def all_states(self, lake: Lakehouse) -> DataFrame:
        return self.live_states(lake).unionByName(self.archive(lake).read())

    def follow(
        self, messages: DataFrame, lake: Lakehouse, every: str | None
    ) -> StreamingQuery:
        live = self.live(lake)
        archive = self.archive(lake)

        def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            states = materialize(self.combine(batch_df))
            if live.exists():
                stored = self.all_states(lake) if self.can_reopen else live.read()
                previous_states = stored.join(states, "shipment_id", "left_semi")
                states = materialize(self.combine(union_all([states, previous_states])))
            archive.append(states.where(~self.is_open()), batch_id)
            live.merge(states.where(self.is_open()), remove=states)

        events = enrich_events(decode_messages(messages).where(is_valid()))
        return start_stream(
            self.states_of(events), lake.checkpoint(self.name), merge_batch, every
        )

    def _no_states(self, lake: Lakehouse) -> DataFrame:
        return self.combine(self.states_of(lake.spark.read.schema(SILVER).parquet()))


def _to_furthest_states(events: DataFrame) -> DataFrame:
    return build_event_states(events, col("kafka_timestamp").alias("last_heard_at"))


def _merge_furthest_states(states: DataFrame) -> DataFrame:
    return merge_states(states, F.max("last_heard_at").alias("last_heard_at"))


def _is_undelivered() -> Column:
    return col("furthest.status") != DELIVERED


def _to_latest_states(events: DataFrame) -> DataFrame:
    event_time = col("event_timestamp")
    return drop_nulls(events, "event_timestamp").select(
        "shipment_id",
        struct(event_time, *SEND_ORDER, *_TRACKING_COLUMNS).alias("latest"),
        when(col("status") == CREATED, event_time).alias("created_at"),
        when(is_delivery(), event_time).alias("previous_delivery_at"),
    )


def _merge_latest_states(states: DataFrame) -> DataFrame:
    return states.groupBy("shipment_id").agg(
        *(F.max(c).alias(c) for c in states.columns[1:])
    )


def _is_open() -> Column:
    return is_in_progress(col("created_at"), col("previous_delivery_at"))


_SHIPMENT_STATE_TRACKER = _Tracker(
    "shipment_state",
    _to_furthest_states,
    _merge_furthest_states,
    _is_undelivered,
    False,
)
_OPEN_SHIPMENTS_TRACKER = _Tracker(
    "open_shipments", _to_latest_states, _merge_latest_states, _is_open, True
)


def _filter_new_notices(notices: DataFrame, lake: Lakehouse) -> DataFrame:
    """Drop notices already emitted, matching on shipment id and, for timeouts, ``last_heard_at``."""
    dedup_key = struct(
        "shipment_id", when(col("reason") == SILENT, col("last_heard_at"))
    )
    emitted_keys = (
        closure_notices_table(lake).read().select(dedup_key.alias("occasion"))
    )
    return notices.withColumn("occasion", dedup_key).join(
        emitted_keys, "occasion", "left_anti"
    )
