WITH readings AS (
    SELECT
        event_id, vehicle_id, event_timestamp,
        lag(fuel_level_pct) OVER (PARTITION BY vehicle_id ORDER BY event_timestamp, event_id)
            AS fuel_before,
        fuel_level_pct AS fuel_after
    FROM silver_shipments
    WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT *,
    fuel_before < 15 AS was_low,
    (epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER (
        PARTITION BY vehicle_id ORDER BY event_timestamp, event_id
    )) / 3600e6 AS hours_since_last
FROM readings
WHERE fuel_after - fuel_before >= 20
