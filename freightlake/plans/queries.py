"""Batch jobs exposed as queries over a data folder. Any writes go to a sandbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from freightlake.functions.payload import decode_payload
from freightlake.operators.keyed import union_all
from freightlake.operators.skew import skew_join
from freightlake.plans import bronze, marts, outbox, quarantine, sandbox, silver, star
from freightlake.plans.dimensions import (
    DATE,
    DIMENSIONS,
    ENTITIES,
    STATUS,
    union_entity_dimensions,
    with_calendar,
)
from freightlake.plans.lakehouse import Lakehouse
from freightlake.plans.publish import get_table_locations, publish, row_counts
from freightlake.plans.refresh import refresh
from freightlake.plans.repair import repair_star
from freightlake.runtime.scratch import materialize, scratch_folder
from freightlake.schema import MESSAGE_KEY
from freightlake.sources.datasets import BRONZE, REGISTER, SCANS, SILVER
from freightlake.sources.targets import FolderTarget
from freightlake.sources.topics import FolderTopic


def event_messages_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the booked scans as keyed JSON messages, and read the messages back."""
    topic = FolderTopic(spark, f"{scratch_folder(spark)}/topic")
    outbox.publish_scans(
        SCANS.read(spark, data_dir), REGISTER.read(spark, data_dir), topic
    )
    messages = topic.read().select(
        col("msg_key").cast("string").alias("message_key"),
        col("msg_value").cast("string").alias("message_json"),
    )
    return messages.select("*", inline(array(decode_payload(col("message_json")))))


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact Bronze by day, and report daily row counts and payload bytes."""
    bronze_df = BRONZE.read(spark, data_dir)
    return bronze.compaction_report(
        bronze_df, bronze.compact(bronze_df, f"{scratch_folder(spark)}/bronze")
    )


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create Silver from Bronze and return it."""
    lake = sandbox.lakehouse_over_bronze(spark, data_dir)
    silver.merge_bronze(lake)
    return lake.silver.read()


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refined Bronze into the existing Silver and return the merged table."""
    lake = sandbox.lakehouse_with_history(spark, data_dir)
    silver.merge_bronze(lake)
    return lake.silver.read()


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into Silver one ingestion week at a time and return the merged table."""
    lake = sandbox.lakehouse_with_history(spark, data_dir)
    silver.merge_new_bronze(lake)
    return lake.silver.read()


def entity_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every driver, vehicle, warehouse and destination with its surrogate key."""
    events = SILVER.read(spark, data_dir)
    return union_entity_dimensions(
        {entity: entity.members(events) for entity in ENTITIES}
    )


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct status with its delivery stage and surrogate key."""
    return STATUS.members(SILVER.read(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct event hour with its calendar fields and surrogate key."""
    return DATE.members(with_calendar(SILVER.read(spark, data_dir)))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from Silver and return the fact table joined to all dimensions."""
    lake = _lakehouse_with_star(spark, data_dir)
    return star.Star.read(lake).follow_keys(*DIMENSIONS).drop("year", "month", "day")


def star_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge refined Bronze into Silver's star schema; compare surrogate keys before and after."""
    lake = _lakehouse_with_star(spark, data_dir)
    keys_before = materialize(union_entity_dimensions(star.Star.read(lake).members))
    star.update_star(lake, silver.refine(BRONZE.read(spark, data_dir)))
    return star.compare_surrogate_keys(keys_before, star.Star.read(lake))


def fact_day_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table used by legacy reports: one row per event and active hour that day."""
    date_members = materialize(dim_date(spark, data_dir))
    return star.match_by_day(SILVER.read(spark, data_dir), date_members).select(
        "event_id",
        "shipment_id",
        "event_timestamp",
        "is_delayed",
        "date_sk",
        "event_date",
        "hour",
    )


def warehouse_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment, delivery and delayed event counts and mean elapsed time per warehouse."""
    return marts.WAREHOUSE_KPI.from_events(SILVER.read(spark, data_dir))


def driver_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment and delivery counts, mean speed and mean fuel level per driver."""
    return marts.DRIVER_KPI.from_events(SILVER.read(spark, data_dir))


def vehicle_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean fuel level and low-fuel and high-speed event counts per vehicle."""
    return marts.VEHICLE_KPI.from_events(SILVER.read(spark, data_dir))


def status_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time event and distinct shipment counts per status."""
    return marts.STATUS_KPI.from_events(SILVER.read(spark, data_dir))


def daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, active shipment and delayed event counts per day."""
    return marts.DAILY_KPI.from_events(SILVER.read(spark, data_dir))


def kpi_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and its five marts; return one row per mart, group and measure."""
    lake = _lakehouse_with_star(spark, data_dir)
    marts.write_marts(lake)
    return union_all(mart.long_form(mart.table(lake).read()) for mart in marts.MARTS)


def kpi_marts_day_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mart measure with the inflated value from joining the date dimension by day."""
    return marts.compare_date_matches(SILVER.read(spark, data_dir))


def daily_kpi_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into Silver and return the daily mart with the affected days restated."""
    lake = sandbox.lakehouse_with_history(spark, data_dir)
    daily_table = marts.DAILY_KPI.table(lake)
    daily_table.replace(marts.DAILY_KPI.from_events(lake.silver.read()))
    restated_days = marts.merge_and_restate_days(
        lake, silver.refine(lake.bronze.read())
    )
    is_restated = (
        col("event_date").cast("string").isin(restated_days).alias("is_restated")
    )
    return daily_table.read().select(
        "event_date", *marts.DAILY_KPI.measures, is_restated
    )


def gold_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve Gold tables, publish them to a folder and count the published rows."""
    lake = _lakehouse_with_star(spark, data_dir)
    marts.write_marts(lake)
    return row_counts(publish(lake, FolderTarget(scratch_folder(spark))))


def batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return row counts for Silver and the published tables."""
    lake = sandbox.lakehouse_with_history(spark, data_dir)
    published = refresh(lake, FolderTarget(scratch_folder(spark)))
    return row_counts({"SILVER_SHIPMENTS": lake.silver.read(), **published})


def refreshed_tables_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh existing tables, read them as plain Parquet and join Silver to the star schema."""
    lake = sandbox.lakehouse_with_history(spark, data_dir)
    target_path = scratch_folder(spark)
    refresh(lake, FolderTarget(target_path), stages=["star", "marts"])
    refresh(lake, FolderTarget(target_path))
    tables = {
        name: spark.read.parquet(path)
        for name, path in get_table_locations(lake).items()
    }
    gold = star.Star(tables[star.FACT], {d: tables[d.name] for d in DIMENSIONS})
    lineage = tables[SILVER.name].select("event_id", *MESSAGE_KEY)
    return lineage.join(gold.follow_keys(*DIMENSIONS), "event_id", "full").select(
        *lineage.columns,
        *("shipment_id", "fuel_level_pct", "is_delayed", "event_timestamp"),
        *(dimension.columns[0] for dimension in DIMENSIONS),
        "hour",
    )


def star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the legacy star schema and return its events with their repair statistics."""
    lake = sandbox.empty_lakehouse(spark)
    repair_stats = repair_star(star.Star.inherited(spark, data_dir), lake)
    events = star.Star.read(lake).follow_keys(*DIMENSIONS)
    member_columns = (
        column for dimension in (*ENTITIES, STATUS) for column in dimension.columns
    )
    output_columns = (
        "event_id",
        "shipment_id",
        "event_timestamp",
        *member_columns,
        "event_date",
        "hour",
    )
    return events.select(*output_columns).join(repair_stats, "event_id")


def rejected_events_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and replay rejected Bronze messages, and return each one's outcome in Silver."""
    lake = sandbox.lakehouse_with_history(spark, data_dir)
    quarantine.quarantine(lake.bronze.read(), lake)
    report_columns = (
        *MESSAGE_KEY,
        "event_id",
        "shipment_id",
        "fuel_level_pct",
        "vehicle_speed_kmh",
    )
    outcomes = quarantine.replay(lake).select(*report_columns, "outcome")
    silver_df = lake.silver.read().select("event_id", "kafka_offset", "fuel_risk")
    silver_df = silver_df.toDF("event_id", "silver_offset", "silver_fuel_risk")
    silver_df = materialize(silver_df.join(outcomes, "event_id", "left_semi"))
    joined = skew_join(outcomes, silver_df, ["event_id"], "left")
    return joined.select(*outcomes.columns, "silver_offset", "silver_fuel_risk")


def _lakehouse_with_star(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = sandbox.empty_lakehouse(spark)
    star.write_star(lake, SILVER.read(spark, data_dir))
    return lake
