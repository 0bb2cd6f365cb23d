WITH heard AS (
    SELECT shipment_id, max(kafka_timestamp) AS last_heard_at
    FROM ${checked_messages}
    WHERE is_valid AND event_timestamp IS NOT NULL
    GROUP BY shipment_id
)
SELECT
    shipment_id,
    if(is_active, 'SILENT', 'DELIVERED') AS reason,
    status, delivery_progress, last_event_at, last_heard_at
FROM ${stream_shipment_state} JOIN heard USING (shipment_id)
QUALIFY NOT is_active OR last_heard_at <= max(last_heard_at) OVER () - INTERVAL 24 HOURS
