WITH marked AS (
    SELECT *,
        event_timestamp > INTERVAL 4 HOUR + lag(event_timestamp) OVER (
            PARTITION BY driver_id ORDER BY event_timestamp
        ) AS follows_pause
    FROM silver_shipments
    WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY driver_id ORDER BY event_timestamp)
            AS shift
    FROM marked
)
SELECT
    driver_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(*) AS events,
    count(*) FILTER (status = 'DELIVERED') AS deliveries,
    max(vehicle_speed_kmh) AS top_speed_kmh
FROM numbered
GROUP BY driver_id, shift
