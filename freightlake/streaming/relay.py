"""Relay Silver events to downstream streaming consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from freightlake.plans.lakehouse import Lakehouse
from freightlake.schema import SILVER
from freightlake.sources.tables import BatchId

# The columns needed to compute shifts and transit times.
_RELAY_COLUMNS = (
    "event_id",
    "shipment_id",
    "driver_id",
    "status",
    "vehicle_speed_kmh",
    "event_timestamp",
)


def relay_silver(lake: Lakehouse, consumer: str) -> DataFrame:
    """Return a stream of the current Silver events that delivers each to ``consumer`` only once.

    Merges rewrite files, so streaming Silver directly would produce duplicates. Instead, each call
    appends new events to a per-consumer log and streams that log. Events are relayed as they are
    at that time; later corrections are not propagated.
    """
    event_log = lake.log(
        f"{consumer}_events", StructType([SILVER[name] for name in _RELAY_COLUMNS])
    )
    if lake.silver.exists():
        event_log.append(
            lake.silver.read().join(event_log.read(), "event_id", "left_anti"),
            BatchId.unique(),
        )
    return event_log.stream()
