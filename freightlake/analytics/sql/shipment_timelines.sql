-- Every timed event with its place among its shipment's events, and its neighbours there.
SELECT *,
    row_number() OVER timeline AS place,
    lag(status) OVER timeline AS previous_status,
    lag(delivery_progress, 1, 0) OVER timeline AS previous_progress,
    lead(status) OVER timeline AS next_status,
    lead(event_timestamp) OVER timeline AS next_timestamp
FROM silver_shipments
WHERE event_timestamp IS NOT NULL
WINDOW timeline AS (PARTITION BY shipment_id ORDER BY event_timestamp, event_id)
