WITH drivers AS (
    SELECT
        warehouse, driver_id,
        count(*) AS moving_events,
        count(*) FILTER (vehicle_speed_kmh > 100) AS high_speed_events,
        high_speed_events / moving_events AS high_speed_rate,
        max(vehicle_speed_kmh) AS top_speed_kmh
    FROM silver_shipments
    WHERE warehouse IS NOT NULL AND driver_id IS NOT NULL AND vehicle_speed_kmh > 0
    GROUP BY warehouse, driver_id
    HAVING moving_events >= 5 AND high_speed_events >= 1
)
SELECT
    warehouse, driver_id,
    (row_number() OVER (
        PARTITION BY warehouse ORDER BY high_speed_rate DESC, moving_events DESC, driver_id
    ))::INTEGER AS driver_rank,
    moving_events, high_speed_events, high_speed_rate, top_speed_kmh
FROM drivers
QUALIFY driver_rank <= 10
