-- The rows that the remaining-time model learns from or is tested on.
SELECT
    e.event_id,
    min(d.event_timestamp) > (SELECT max(kafka_timestamp) FROM silver_shipments) - INTERVAL 168 HOUR
        AS is_test,
    min(epoch_us(d.event_timestamp) - epoch_us(e.event_timestamp)) / 60e6 AS actual_minutes
FROM silver_shipments e
JOIN silver_shipments d ON d.shipment_id = e.shipment_id AND d.event_timestamp > e.event_timestamp
WHERE d.status = 'DELIVERED'
    AND e.delivery_progress BETWEEN 1 AND 5
    AND e.elapsed_minutes IS NOT NULL
    AND e.estimated_delivery_minutes IS NOT NULL
GROUP BY e.event_id
