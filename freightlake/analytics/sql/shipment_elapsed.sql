SELECT
    event_id, shipment_id, event_timestamp,
    min(event_timestamp) OVER (PARTITION BY shipment_id) AS started_at,
    (epoch_us(event_timestamp) - epoch_us(started_at)) // 60000000 AS minutes_since_start,
    elapsed_minutes - minutes_since_start AS drift_minutes
FROM silver_shipments
WHERE event_timestamp IS NOT NULL
