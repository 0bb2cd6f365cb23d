SELECT
    shipment_id, status, delivery_progress,
    min(event_timestamp) OVER (PARTITION BY shipment_id) AS first_event_at,
    max(event_timestamp) OVER (PARTITION BY shipment_id) AS last_event_at,
    status <> 'DELIVERED' AS is_active
FROM silver_shipments
WHERE event_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY delivery_progress DESC, event_timestamp DESC, event_id DESC, status DESC
) = 1
