"""Streaming jobs as queries. Each processes all available input data in a sandbox lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from freightlake.models import delay_risk
from freightlake.plans import sandbox
from freightlake.plans.refresh import refresh
from freightlake.runtime.scratch import scratch_folder
from freightlake.sources.datasets import BRONZE, MESSAGES, REGISTER, SILVER
from freightlake.sources.targets import FolderTarget
from freightlake.streaming import (
    hourly,
    road_times,
    scoring,
    screening,
    shifts,
    tracking,
)
from freightlake.streaming.ingest import ingest
from freightlake.streaming.upsert import upsert_silver


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an empty Bronze table and return its rows."""
    lake = sandbox.empty_lakehouse(spark)
    ingest(MESSAGES.stream(spark, data_dir), lake).awaitTermination()
    return lake.bronze.read()


def topic_to_published_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic through Bronze, Silver and Gold; return the published warehouse KPIs."""
    lake = sandbox.empty_lakehouse(spark)
    sandbox.copy_bronze(lake, data_dir)
    sandbox.copy_silver(lake, data_dir)
    ingest(MESSAGES.stream(spark, data_dir), lake).awaitTermination()
    return refresh(lake, FolderTarget(scratch_folder(spark)))["WAREHOUSE_KPI"]


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each event's latest valid Bronze record into the existing Silver and return Silver."""
    lake = sandbox.lakehouse_with_history(spark, data_dir)
    upsert_silver(lake.bronze.stream(), lake).awaitTermination()
    return lake.silver.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid events and dead letters, and return the dead letters."""
    lake = sandbox.empty_lakehouse(spark)
    screening.split_dead_letters(
        MESSAGES.stream(spark, data_dir), lake
    ).awaitTermination()
    return screening.dead_letters(lake).read()


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one deduplicated alert for each risk or delay on the topic."""
    lake = sandbox.empty_lakehouse(spark)
    screening.raise_risk_alerts(
        MESSAGES.stream(spark, data_dir), lake
    ).awaitTermination()
    return screening.risk_alerts(lake).read()


def stream_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that are unbooked, misrouted or have the wrong vehicle or driver."""
    lake = sandbox.empty_lakehouse(spark)
    register = REGISTER.read(spark, data_dir)
    screening.check_bookings(
        MESSAGES.stream(spark, data_dir), register, lake
    ).awaitTermination()
    return screening.booking_findings_table(lake).read()


def stream_shipment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's current state after consuming the whole topic."""
    lake = sandbox.empty_lakehouse(spark)
    tracking.track_shipments(MESSAGES.stream(spark, data_dir), lake).awaitTermination()
    return tracking.live_states(lake)


def stream_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closure notices for delivered or inactive shipments whose state was evicted."""
    lake = sandbox.empty_lakehouse(spark)
    tracking.track_shipments(MESSAGES.stream(spark, data_dir), lake).awaitTermination()
    tracking.emit_closure_notices(lake)
    return tracking.closure_notices_table(lake).read()


def stream_open_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments that are still open after consuming the whole topic."""
    lake = sandbox.empty_lakehouse(spark)
    tracking.track_open_shipments(
        MESSAGES.stream(spark, data_dir), lake
    ).awaitTermination()
    return tracking.open_shipments(lake)


def stream_hourly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze and return hourly event, shipment, delivery and delay counts per warehouse."""
    lake = sandbox.empty_lakehouse(spark)
    hourly.maintain_hourly_kpi(BRONZE.stream(spark, data_dir), lake).awaitTermination()
    return hourly.hourly_kpi(lake).read()


def stream_driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver and return each driver's shifts."""
    lake = sandbox.empty_lakehouse(spark)
    shifts.maintain_shifts(SILVER.stream(spark, data_dir), lake).awaitTermination()
    return shifts.driver_shifts(lake).read()


def stream_pickup_to_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver and return each delivery with its pickup and transit time."""
    lake = sandbox.empty_lakehouse(spark)
    road_times.maintain_road_times(
        SILVER.stream(spark, data_dir), lake
    ).awaitTermination()
    return road_times.road_times(lake).read()


def stream_delay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the delay model on Silver, then score the topic's new shipments with it."""
    lake = sandbox.empty_lakehouse(spark)
    model_path = f"{lake.root}/models/delay_risk"
    delay_risk.train(SILVER.read(spark, data_dir), model_path)
    scoring.score_new_shipments(
        MESSAGES.stream(spark, data_dir), model_path, lake
    ).awaitTermination()
    return scoring.delay_scores_table(lake).read()
