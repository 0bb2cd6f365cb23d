SELECT
    vehicle_id,
    avg(fuel_level_pct) AS avg_fuel,
    count(*) FILTER (fuel_risk = 'LOW_FUEL') AS low_fuel_events,
    count(*) FILTER (speed_risk = 'HIGH_SPEED') AS high_speed_events
FROM silver_shipments
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
