WITH deliveries AS (
    SELECT * FROM silver_shipments
    WHERE status = 'DELIVERED'
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY event_timestamp NULLS LAST, event_id
    ) = 1
)
SELECT
    warehouse, destination,
    count(*) AS deliveries,
    count(*) FILTER (NOT is_delayed) AS on_time,
    count(*) FILTER (is_delayed) AS late,
    on_time / nullif(on_time + late, 0) AS on_time_rate,
    median(elapsed_minutes::DOUBLE) AS median_minutes,
    avg(elapsed_minutes::BIGINT - estimated_delivery_minutes) AS avg_overrun_minutes
FROM deliveries
WHERE warehouse IS NOT NULL AND destination IS NOT NULL
GROUP BY warehouse, destination
