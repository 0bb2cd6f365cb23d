SELECT
    driver_id,
    avg(vehicle_speed_kmh) AS avg_speed,
    count(*) FILTER (vehicle_speed_kmh > 100) / count(*) AS high_speed_rate,
    count(*) FILTER (fuel_level_pct < 15) / count(*) AS low_fuel_rate
FROM silver_shipments
WHERE driver_id IS NOT NULL AND vehicle_speed_kmh > 0
GROUP BY driver_id
HAVING count(*) >= 5
