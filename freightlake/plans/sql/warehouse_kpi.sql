SELECT
    warehouse,
    count(DISTINCT shipment_id) AS total_shipments,
    count(*) FILTER (status = 'DELIVERED') AS delivered_shipments,
    count(*) FILTER (is_delayed) AS delayed_events,
    avg(elapsed_minutes) AS avg_elapsed_minutes
FROM silver_shipments
WHERE warehouse IS NOT NULL
GROUP BY warehouse
