WITH latest AS (
    SELECT *, (SELECT max(kafka_timestamp) FROM silver_shipments) AS as_of
    FROM silver_shipments
    WHERE event_timestamp IS NOT NULL
        AND elapsed_minutes IS NOT NULL
        AND estimated_delivery_minutes IS NOT NULL
        AND shipment_id NOT IN (SELECT shipment_id FROM silver_shipments WHERE status = 'DELIVERED')
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY event_timestamp DESC, event_id DESC
    ) = 1
)
SELECT
    shipment_id, status, warehouse, driver_id,
    event_timestamp AS last_event_at,
    greatest(epoch_us(as_of) - epoch_us(event_timestamp), 0) // 60000000 AS silent_minutes,
    silent_minutes + elapsed_minutes - estimated_delivery_minutes AS overdue_minutes
FROM latest
WHERE overdue_minutes > 0
