SELECT
    event_id, kafka_partition, kafka_offset, shipment_id, fuel_level_pct, is_delayed,
    event_timestamp, driver_id, vehicle_id, warehouse, destination, status,
    (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
    hour(event_timestamp AT TIME ZONE 'UTC')::INTEGER AS hour
FROM ${silver_merge}
