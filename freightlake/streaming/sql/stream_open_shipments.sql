SELECT
    shipment_id, status, driver_id, vehicle_id, warehouse, destination,
    max(event_timestamp) FILTER (status = 'CREATED') OVER shipment AS created_at,
    event_timestamp AS last_event_at,
    max(event_timestamp) FILTER (status = 'DELIVERED') OVER shipment AS previous_delivery_at
FROM ${checked_messages}
WHERE is_valid AND event_timestamp IS NOT NULL
WINDOW shipment AS (PARTITION BY shipment_id)
QUALIFY (previous_delivery_at IS NULL OR created_at > previous_delivery_at)
    AND row_number() OVER (
        PARTITION BY shipment_id
        ORDER BY event_timestamp DESC, kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
    ) = 1
