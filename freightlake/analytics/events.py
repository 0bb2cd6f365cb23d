"""Views of Silver events shared by reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from freightlake.operators.keyed import drop_nulls
from freightlake.operators.ordered import OrderedGroups
from freightlake.schema import EVENT_ORDER


def group_ordered_events(silver: DataFrame, key: str = "shipment_id") -> OrderedGroups:
    """Group events by ``key`` in event order, dropping rows with a null key or timestamp."""
    return OrderedGroups.of(
        drop_nulls(silver, key, "event_timestamp"), [key], EVENT_ORDER
    )


def filter_moving_events(silver: DataFrame) -> DataFrame:
    """Return events with a non-null driver and a positive speed."""
    return drop_nulls(silver, "driver_id").where(col("vehicle_speed_kmh") > 0)


def latest_sent_at(silver: DataFrame) -> Column:
    """Return the latest Kafka timestamp, used as "now" because event times can be wrong."""
    return silver.agg(F.max("kafka_timestamp")).scalar()


def next_time_after_run(next_time_col: str) -> Column:
    """Aggregate a run of rows to the timestamp of the following row, or null if there is none."""
    return when(count(next_time_col) == count("*"), F.max(next_time_col))
