"""Checks that payload fields and value ranges conform to the producer data contract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    least,
    octet_length,
    zeroifnull,
)

from freightlake.functions.clock import parse_iso, utc_date
from freightlake.functions.payload import mask_json_values, infer_field_types
from freightlake.functions.rules import in_range
from freightlake.schema import PAYLOAD, SEND_ORDER, STAGES


def producer_rules() -> dict[str, Column]:
    """Return the producer data contract rules, which are stricter than Silver's validation."""
    ids = ("event_id", "shipment_id", "driver_id", "vehicle_id")
    return {
        "ids_present": least(*(zeroifnull(octet_length(column)) for column in ids)) > 0,
        "key_matches": col("kafka_key") == col("shipment_id"),
        "status_known": col("status").isin(*STAGES),
        "temperature_range": in_range("temperature_c", -10, 25),
        "speed_range": in_range("vehicle_speed_kmh", 0, 110),
        "fuel_range": in_range("fuel_level_pct", 5, 100),
        "estimate_range": in_range("estimated_delivery_minutes", 120, 1440),
        "elapsed_range": in_range("elapsed_minutes", 0),
        "time_readable": parse_iso("event_time").isNotNull(),
    }


def rule_report(bronze: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Compute each rule's failure rate per ingestion date. A null result counts as a failure."""
    rules = rules or producer_rules()
    daily = bronze.groupBy(utc_date("ingestion_timestamp").alias("ingestion_date")).agg(
        count("*").alias("checked_rows"),
        *((count("*") - count_if(rule)).alias(name) for name, rule in rules.items()),
    )
    failures = daily.unpivot(
        ["ingestion_date", "checked_rows"], None, "rule_name", "failed_rows"
    )
    rate = (col("failed_rows") / col("checked_rows")).alias("failure_rate")
    return failures.select(
        "ingestion_date", "rule_name", "checked_rows", "failed_rows", rate
    )


def detect_schema_drift(bronze: DataFrame) -> DataFrame:
    """List each top-level field and type in the raw JSON, with when it was first and last seen.

    This exposes undeclared fields and type mismatches, which are lost when a payload is parsed.
    """
    # There are few distinct JSON structures, so shuffle only the structure and parse each one once.
    structures = (
        bronze.select(*SEND_ORDER, mask_json_values(col("raw_json")).alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_seen_at"),
            F.max("kafka_timestamp").alias("last_seen_at"),
        )
    )
    is_declared = col("field_name").isin(PAYLOAD.names).alias("is_declared")
    return (
        structures.select("*", inline(infer_field_types(col("shape"))))
        .groupBy("field_name", "json_kind", is_declared)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
