SELECT
    grouping(warehouse, destination, is_fragile)::INTEGER AS rolled_up,
    warehouse, destination, is_fragile,
    count(*) AS total_events,
    count(DISTINCT shipment_id) AS total_shipments,
    count(*) FILTER (is_delayed) AS delayed_events,
    count(*) FILTER (fuel_risk = 'LOW_FUEL') AS low_fuel_events,
    count(*) FILTER (speed_risk = 'HIGH_SPEED') AS high_speed_events,
    count(*) FILTER (temperature_risk = 'COLD_RISK') AS cold_events,
    count(*) FILTER (temperature_risk = 'HEAT_RISK') AS heat_events
FROM silver_shipments
GROUP BY CUBE (warehouse, destination, is_fragile)
HAVING count(*) > 0
