"""Quarantine messages that fail Silver validation, and replay those that can be repaired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from freightlake.functions.labels import first_matching_label, concat_matching_labels
from freightlake.functions.payload import extract_quoted_integer
from freightlake.functions.rules import (
    DEFAULT_LIMITS,
    RiskLimits,
    validation_failures,
    is_valid,
)
from freightlake.operators.keyed import drop_nulls
from freightlake.operators.skew import skew_join
from freightlake.plans.lakehouse import Lakehouse
from freightlake.plans.silver import enrich_events
from freightlake.runtime.scratch import materialize
from freightlake.schema import BRONZE, MESSAGE_KEY, SEND_ORDER
from freightlake.sources.folders import KeyedFolder
from freightlake.sources.tables import Layout

REJECTED, SUPERSEDED = "REJECTED", "SUPERSEDED"


def quarantine_table(lake: Lakehouse) -> KeyedFolder:
    """Return the table of rejected Bronze rows, each with all its rejection ``reasons``."""
    return lake.side_table("quarantine", Layout(MESSAGE_KEY))


def quarantine(bronze: DataFrame, lake: Lakehouse) -> None:
    """Overwrite the quarantine table with invalid messages, ignoring superseded event versions."""
    # Only the few invalid rows need their payload; the rest need just the event id and send order.
    invalid = materialize(bronze.where(~is_valid()).dropDuplicates(list(MESSAGE_KEY)))
    send_order = struct(*SEND_ORDER)
    versions = drop_nulls(bronze, "event_id").select("event_id", *SEND_ORDER)
    matched_versions = skew_join(
        versions, invalid.select("event_id").distinct(), ["event_id"], "left_semi"
    )
    latest = matched_versions.groupBy("event_id").agg(F.max(send_order).alias("newest"))
    joined = skew_join(invalid, latest, ["event_id"], "left")
    is_latest = col("event_id").isNull() | (send_order == col("newest"))
    quarantine_table(lake).replace(_with_rejection_reasons(joined.where(is_latest)))


def replay(lake: Lakehouse, limits: RiskLimits = DEFAULT_LIMITS) -> DataFrame:
    """Repair quarantined messages from their raw data, and merge the valid ones into Silver.

    A missing shipment id is filled from the message key, and a quoted fuel level or speed is parsed
    as an integer. Returns each message after repair, with its ``outcome``: ``REJECTED`` (remains in
    quarantine), ``INSERTED``, ``SUPERSEDED`` (Silver has a version that was sent later) or
    ``REPLACED`` (overwrote the Silver row). The writes are idempotent.
    """
    repaired = (
        quarantine_table(lake)
        .read()
        .withColumns(_repair_expressions())
        .select(*BRONZE.names)
    )
    stored = lake.silver.read().select("event_id", struct(*SEND_ORDER).alias("_stored"))
    matched_versions = materialize(
        stored.join(repaired.where(is_valid()), "event_id", "left_semi")
    )
    outcome_conditions = {
        REJECTED: ~is_valid(),
        "INSERTED": col("_stored").isNull(),
        SUPERSEDED: col("_stored") > struct(*SEND_ORDER),
    }
    outcome = first_matching_label(outcome_conditions, "REPLACED").alias("outcome")
    classified = skew_join(repaired, matched_versions, ["event_id"], "left").select(
        *BRONZE.names, outcome
    )
    classified = materialize(classified)

    # Merge into Silver first, so that a failure between the two writes loses no events.
    recovered = classified.where(~col("outcome").isin(REJECTED, SUPERSEDED))
    lake.silver.merge(enrich_events(recovered.drop("outcome"), limits))
    quarantine_table(lake).replace(
        _with_rejection_reasons(classified.where(col("outcome") == REJECTED))
    )
    return classified


def _repair_expressions() -> dict[str, Column]:
    numeric_columns = ("fuel_level_pct", "vehicle_speed_kmh")
    unquoted = {
        name: coalesce(name, extract_quoted_integer(col("raw_json"), name))
        for name in numeric_columns
    }
    return unquoted | {"shipment_id": coalesce("shipment_id", "kafka_key")}


def _with_rejection_reasons(df: DataFrame) -> DataFrame:
    return df.select(
        *BRONZE.names, concat_matching_labels(validation_failures()).alias("reasons")
    )
