WITH candidates AS (
    SELECT * FROM ${newest_copies}
    UNION
    SELECT * FROM ${checked_bronze} WHERE event_id IS NULL
)
SELECT
    kafka_partition, kafka_offset, event_id, shipment_id, raw_json,
    concat_ws(
        ',',
        if(event_id IS NULL, 'no_event_id', NULL),
        if(shipment_id IS NULL, 'no_shipment_id', NULL),
        if(status IS NULL, 'no_status', NULL),
        if(fuel_level_pct BETWEEN 0 AND 100, NULL, 'bad_fuel'),
        if(vehicle_speed_kmh >= 0, NULL, 'bad_speed')
    ) AS reasons
FROM candidates
WHERE NOT is_valid
