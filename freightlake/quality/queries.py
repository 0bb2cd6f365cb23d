"""Queries that run the data quality checks on the input datasets."""

from pyspark.sql import DataFrame, SparkSession

from freightlake.plans.quarantine import quarantine, quarantine_table
from freightlake.plans.sandbox import empty_lakehouse
from freightlake.plans.star import Star
from freightlake.quality import consistency, integrity, payloads, refinement, transport
from freightlake.schema import MESSAGE_KEY
from freightlake.sources.datasets import BRONZE, MESSAGES, REGISTER, SILVER, Inputs


def offset_ranges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the offset ranges of each ingested batch and flag replayed batches."""
    return transport.offset_ranges(BRONZE.read(spark, inputs))


def offset_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find offset ranges missing from both Bronze and the topic."""
    return transport.find_offset_gaps(
        BRONZE.read(spark, inputs), MESSAGES.read(spark, inputs)
    )


def arrival_lag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report daily ingestion lag and out-of-order event counts for Bronze."""
    return transport.arrival_lag(BRONZE.read(spark, inputs))


def quality_rule_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the daily failure rate of each producer data contract rule."""
    return payloads.rule_report(BRONZE.read(spark, inputs))


def payload_field_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the fields and types in the raw JSON, including undeclared ones."""
    return payloads.detect_schema_drift(BRONZE.read(spark, inputs))


def rejected_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Quarantine messages that fail Silver's validation and return them with all reasons."""
    lake = empty_lakehouse(spark)
    quarantine(BRONZE.read(spark, inputs), lake)
    output_columns = (*MESSAGE_KEY, "event_id", "shipment_id", "raw_json", "reasons")
    return quarantine_table(lake).read().select(*output_columns)


def layer_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Break down each day's Bronze row count by outcome of the Silver load."""
    return refinement.layer_reconciliation(BRONZE.read(spark, inputs))


def duplicate_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find events sent more than once and the fields that differ between duplicates."""
    return refinement.duplicate_conflicts(BRONZE.read(spark, inputs))


def silver_merge_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview which events the Silver merge would insert, update or leave stale."""
    return refinement.merge_preview(
        BRONZE.read(spark, inputs), SILVER.read(spark, inputs)
    )


def shipment_attribute_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find shipments whose events conflict on attributes that should be constant."""
    return consistency.find_attribute_conflicts(SILVER.read(spark, inputs))


def mart_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the events and shipments that each mart drops because of null keys."""
    return consistency.mart_coverage(SILVER.read(spark, inputs))


def register_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find shipment ids whose bookings and tracked events do not reconcile."""
    register = REGISTER.read(spark, inputs)
    return consistency.register_reconciliation(register, SILVER.read(spark, inputs))


def place_name_variants(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List warehouse and destination name variants with their most frequent spelling."""
    return consistency.find_place_name_variants(SILVER.read(spark, inputs))


def vehicle_clock_faults(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find vehicles whose scanners report unparseable, future or implausibly old timestamps."""
    return transport.find_clock_faults(SILVER.read(spark, inputs))


def star_integrity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the missing, duplicate and unreferenced keys in each table of the input star schema."""
    input_star = Star.inherited(spark, inputs)
    return integrity.check_referential_integrity(input_star, input_star.fact)
