"""Producer: join scans to their bookings and publish them as messages to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from freightlake.functions.clock import format_iso, whole_minutes_between
from freightlake.functions.payload import encode_payload
from freightlake.operators.asof import asof_join
from freightlake.operators.keyed import drop_nulls
from freightlake.runtime.scratch import materialize
from freightlake.schema import PAYLOAD
from freightlake.sources.topics import Topic


def with_booking(df: DataFrame, bookings: DataFrame, time_column: str) -> DataFrame:
    """Add the ``booking`` for each row's shipment id as of ``time_column``, or null if none.

    Shipment ids are reused, so this selects the latest booking created at or before that time.
    """
    return asof_join(
        df,
        materialize(bookings.distinct()),
        ["shipment_id"],
        row_time=time_column,
        candidate_time="created_at",
        name="booking",
    )


def scans_to_events(scans: DataFrame, bookings: DataFrame) -> DataFrame:
    """Deduplicate scans and build an event payload for each one that has a booking."""
    joined = with_booking(materialize(scans.distinct()), bookings, "scanned_at")
    time_columns = {
        "elapsed_minutes": whole_minutes_between("created_at", "scanned_at").try_cast(
            "int"
        ),
        "event_time": format_iso("scanned_at"),
    }
    flattened = drop_nulls(joined, "booking").select(*scans.columns, "booking.*")
    return flattened.withColumns(time_columns).select(*PAYLOAD.names)


def to_messages(events: DataFrame) -> DataFrame:
    """Encode events as UTF-8 JSON, keyed by shipment id to keep each shipment in one partition."""
    return events.select(
        col("shipment_id").cast("binary").alias("key"),
        encode_payload().cast("binary").alias("value"),
    )


def publish_scans(scans: DataFrame, bookings: DataFrame, topic: Topic) -> None:
    """Send one message for every scan that has a booking."""
    topic.send(to_messages(scans_to_events(scans, bookings)))
