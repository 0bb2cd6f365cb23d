"""Streaming message validation: dead-letter routing, risk alerts and booking checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import StringType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from freightlake.functions.clock import parse_iso
from freightlake.functions.labels import first_matching_label
from freightlake.functions.rules import (
    DEFAULT_LIMITS,
    NORMAL,
    RiskLimits,
    validation_failures,
    is_valid,
)
from freightlake.operators.keyed import drop_nulls
from freightlake.plans.bronze import decode_messages, with_topic_position
from freightlake.plans.lakehouse import Lakehouse
from freightlake.plans.outbox import with_booking
from freightlake.plans.silver import enrich_events
from freightlake.runtime.scratch import materialize
from freightlake.schema import LINEAGE, PAYLOAD, POSITION, extend
from freightlake.sources.folders import AppendFolder
from freightlake.sources.tables import BatchId
from freightlake.streaming.runner import start_stateful_stream, start_stream
from freightlake.streaming.sightings import deduplicate_stream

# Fields that must match between a message and its booking, in order of reporting priority.
_MISMATCHES = {
    "WRONG_DESTINATION": "destination",
    "WRONG_VEHICLE": "vehicle_id",
    "WRONG_DRIVER": "driver_id",
}


def valid_events_table(lake: Lakehouse) -> AppendFolder:
    """Return the table of decoded messages that passed validation in :func:`split_dead_letters`."""
    return lake.log("usable_events", extend(LINEAGE, PAYLOAD))


def dead_letters(lake: Lakehouse) -> AppendFolder:
    """Return the table of rejected messages, each with its first validation failure."""
    columns = extend(POSITION, problem=StringType(), raw_json=StringType())
    return lake.log("dead_letters", columns)


def risk_alerts(lake: Lakehouse) -> AppendFolder:
    """Return the table written by :func:`raise_risk_alerts`."""
    columns = extend(
        event_id=StringType(), shipment_id=StringType(), alert=StringType()
    )
    return lake.log("risk_alerts", columns)


def booking_findings_table(lake: Lakehouse) -> AppendFolder:
    """Return the table written by :func:`check_bookings`."""
    columns = extend(
        POSITION,
        event_id=StringType(),
        shipment_id=StringType(),
        booked_at=TimestampType(),
        finding=StringType(),
    )
    return lake.log("booking_findings", columns)


def split_dead_letters(
    messages: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Append each message to either :func:`valid_events_table` or :func:`dead_letters`.

    Each message is validated independently against the Silver rules, including duplicates.
    """
    failures = validation_failures()
    rejection_rules = {
        "EMPTY": zeroifnull(octet_length("raw_json")) == 0,
        "UNREADABLE": ~col("is_readable"),
        "MISSING_FIELD": failures["no_event_id"]
        | failures["no_shipment_id"]
        | failures["no_status"],
        "BAD_FUEL": failures["bad_fuel"],
        "BAD_SPEED": failures["bad_speed"],
    }
    validated = with_topic_position(decode_messages(messages)).withColumn(
        "problem", first_matching_label(rejection_rules)
    )

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_df.persist()
        try:
            valid_events_table(lake).append(
                batch_df.where(col("problem").isNull()), batch_id
            )
            dead_letters(lake).append(drop_nulls(batch_df, "problem"), batch_id)
        finally:
            batch_df.unpersist()

    return start_stream(validated, lake.checkpoint("dead_letters"), route_batch, every)


def raise_risk_alerts(
    messages: DataFrame,
    lake: Lakehouse,
    every: str | None = None,
    limits: RiskLimits = DEFAULT_LIMITS,
    resend_horizon: str | None = None,
) -> StreamingQuery:
    """Append one alert per risk or delay of a valid event, deduplicated across resends.

    By default, deduplication state is kept on disk indefinitely. If producers never resend after a
    known interval such as ``"30 days"``, pass it as ``resend_horizon`` so Spark can evict old state.
    """
    events = enrich_events(decode_messages(messages).where(is_valid()), limits)
    delay = first_matching_label({"DELAYED": col("is_delayed")}, NORMAL)
    risks = array_remove(
        array("fuel_risk", "speed_risk", "temperature_risk", delay), NORMAL
    )
    alerts = events.withColumn("alert", explode(risks))
    keys = ["event_id", "shipment_id", "alert"]
    if resend_horizon:
        watermarked = alerts.withWatermark("kafka_timestamp", resend_horizon)
        new_alerts = watermarked.dropDuplicatesWithinWatermark(keys).select(*keys)
        mode = "append"
    else:
        new_alerts = deduplicate_stream(alerts.select(*keys))
        mode = "update"
    checkpoint = lake.checkpoint("risk_alerts")
    return start_stateful_stream(
        new_alerts, checkpoint, risk_alerts(lake).append, every, mode
    )


def check_bookings(
    messages: DataFrame, register: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Append a finding for each message with a missing or mismatched booking as of its event time.

    A null on either side is not a mismatch. Messages without a shipment id or a parseable event
    time cannot be checked and are skipped.

    A register read from plain files is a snapshot taken at startup; restart to see new bookings.
    """
    parsed = with_topic_position(decode_messages(messages)).select(
        *POSITION.names,
        "event_id",
        "shipment_id",
        *_MISMATCHES.values(),
        parse_iso("event_time").alias("event_timestamp"),
    )
    booking = col("booking")
    mismatches = {
        name: col(field) != booking[field] for name, field in _MISMATCHES.items()
    }
    finding_columns = {
        "booked_at": booking["created_at"],
        "finding": first_matching_label({"NOT_BOOKED": booking.isNull(), **mismatches}),
    }

    def check_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        events = materialize(batch_df)
        # Materialize so Spark can broadcast a small batch's ids and split skewed join keys.
        shipment_ids = materialize(events.select("shipment_id").distinct())
        bookings = register.join(shipment_ids, "shipment_id", "left_semi")
        checked = with_booking(events, bookings, "event_timestamp").withColumns(
            finding_columns
        )
        booking_findings_table(lake).append(drop_nulls(checked, "finding"), batch_id)

    checkable_events = drop_nulls(parsed, "shipment_id", "event_timestamp")
    return start_stream(
        checkable_events, lake.checkpoint("booking_findings"), check_batch, every
    )
