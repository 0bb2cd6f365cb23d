SELECT
    status,
    delivery_progress,
    count(*) AS total_events,
    count(DISTINCT shipment_id) AS total_shipments
FROM silver_shipments
GROUP BY status, delivery_progress
