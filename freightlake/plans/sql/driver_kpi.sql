SELECT
    driver_id,
    count(DISTINCT shipment_id) AS shipments_handled,
    count(*) FILTER (status = 'DELIVERED') AS completed_deliveries,
    avg(vehicle_speed_kmh) AS avg_speed,
    avg(fuel_level_pct) AS avg_fuel
FROM silver_shipments
WHERE driver_id IS NOT NULL
GROUP BY driver_id
