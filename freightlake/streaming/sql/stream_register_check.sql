WITH usable AS (
    SELECT * FROM ${checked_messages} WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT
    m.kafka_partition AS msg_partition,
    m.kafka_offset AS msg_offset,
    m.event_id,
    m.shipment_id,
    b.created_at AS booked_at,
    CASE
        WHEN b.created_at IS NULL THEN 'NOT_BOOKED'
        WHEN m.destination <> b.destination THEN 'WRONG_DESTINATION'
        WHEN m.vehicle_id <> b.vehicle_id THEN 'WRONG_VEHICLE'
        WHEN m.driver_id <> b.driver_id THEN 'WRONG_DRIVER'
    END AS finding
FROM usable m
ASOF LEFT JOIN shipment_register b
    ON m.shipment_id = b.shipment_id AND m.event_timestamp >= b.created_at
WHERE finding IS NOT NULL
