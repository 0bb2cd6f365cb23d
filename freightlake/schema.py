"""Schemas for shipment events at each step from the scanner to Silver."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The statuses of a normal delivery, in order. A status's stage is its 1-based position.
STAGES = (
    "CREATED",
    "PICKED_UP",
    "IN_TRANSIT",
    "ARRIVED_AT_HUB",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
)
CREATED = STAGES[0]
PICKED_UP = STAGES[1]
DELIVERED = STAGES[-1]

# Sort keys for ordering messages by send time and events by event time.
SEND_ORDER = ("kafka_timestamp", "kafka_partition", "kafka_offset")
EVENT_ORDER = ("event_timestamp", "event_id")

# The unique key of a message, and the shipment attributes that are fixed at booking time.
MESSAGE_KEY = ("kafka_partition", "kafka_offset")
BOOKED_ATTRIBUTES = (
    "driver_id",
    "vehicle_id",
    "warehouse",
    "destination",
    "is_fragile",
    "estimated_delivery_minutes",
)


def extend(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The JSON payload fields of an event, in the order that producers write them.
PAYLOAD = extend(
    event_id=StringType(),
    shipment_id=StringType(),
    driver_id=StringType(),
    vehicle_id=StringType(),
    warehouse=StringType(),
    destination=StringType(),
    status=StringType(),
    temperature_c=DoubleType(),
    vehicle_speed_kmh=IntegerType(),
    fuel_level_pct=IntegerType(),
    is_fragile=BooleanType(),
    estimated_delivery_minutes=IntegerType(),
    elapsed_minutes=IntegerType(),
    event_time=StringType(),
)

# A message on the topic: its key, value and broker metadata.
MESSAGE = extend(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
)

# A message's partition and offset, as named in streaming outputs.
POSITION = extend(msg_partition=IntegerType(), msg_offset=LongType())

# The MESSAGE columns as stored in Bronze, in the same order.
LINEAGE = extend(
    kafka_key=StringType(),
    raw_json=StringType(),
    kafka_topic=StringType(),
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    kafka_timestamp=TimestampType(),
)

BRONZE = extend(LINEAGE, PAYLOAD, ingestion_timestamp=TimestampType())

SILVER = extend(
    BRONZE,
    event_timestamp=TimestampType(),
    delivery_progress=IntegerType(),
    is_delayed=BooleanType(),
    fuel_risk=StringType(),
    speed_risk=StringType(),
    temperature_risk=StringType(),
)

# A booking, valid from created_at until the next booking with the same shipment id.
REGISTER = extend(
    shipment_id=StringType(),
    driver_id=StringType(),
    vehicle_id=StringType(),
    warehouse=StringType(),
    destination=StringType(),
    created_at=TimestampType(),
    estimated_delivery_minutes=IntegerType(),
    is_fragile=BooleanType(),
)

# A scanner reading, before it is joined with its booking and published.
SCAN = extend(
    event_id=StringType(),
    shipment_id=StringType(),
    status=StringType(),
    temperature_c=DoubleType(),
    vehicle_speed_kmh=IntegerType(),
    fuel_level_pct=IntegerType(),
    scanned_at=TimestampType(),
)

# The star schema tables written by previous refreshes.
STAR = {
    "dim_driver": extend(driver_id=StringType(), driver_sk=LongType()),
    "dim_vehicle": extend(vehicle_id=StringType(), vehicle_sk=LongType()),
    "dim_warehouse": extend(warehouse=StringType(), warehouse_sk=LongType()),
    "dim_destination": extend(destination=StringType(), destination_sk=LongType()),
    "dim_status": extend(
        status=StringType(), delivery_progress=IntegerType(), status_sk=LongType()
    ),
    "dim_date": extend(
        event_date=DateType(),
        year=IntegerType(),
        month=IntegerType(),
        day=IntegerType(),
        hour=IntegerType(),
        date_sk=LongType(),
    ),
    "fact_events": extend(
        event_id=StringType(),
        shipment_id=StringType(),
        driver_sk=LongType(),
        vehicle_sk=LongType(),
        warehouse_sk=LongType(),
        destination_sk=LongType(),
        status_sk=LongType(),
        date_sk=LongType(),
        temperature_c=DoubleType(),
        vehicle_speed_kmh=IntegerType(),
        fuel_level_pct=IntegerType(),
        is_fragile=BooleanType(),
        estimated_delivery_minutes=IntegerType(),
        elapsed_minutes=IntegerType(),
        is_delayed=BooleanType(),
        event_timestamp=TimestampType(),
        fuel_risk=StringType(),
        speed_risk=StringType(),
        temperature_risk=StringType(),
    ),
}
