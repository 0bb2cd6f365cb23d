WITH messages AS (
    SELECT DISTINCT * FROM ${checked_bronze} WHERE event_id IS NOT NULL
), cells AS (
    SELECT * FROM (
        SELECT COLUMNS([
            'event_id', 'shipment_id', 'driver_id', 'vehicle_id', 'warehouse', 'destination',
            'status', 'temperature_c', 'vehicle_speed_kmh', 'fuel_level_pct', 'is_fragile',
            'estimated_delivery_minutes', 'elapsed_minutes', 'event_time'
        ])::TEXT
        FROM messages
    ) UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (event_id))))
), differing AS (
    SELECT event_id, field FROM cells GROUP BY event_id, field HAVING count(DISTINCT [content]) > 1
)
SELECT
    event_id,
    count(*) AS messages,
    count(DISTINCT (
        shipment_id, driver_id, vehicle_id, warehouse, destination, status, temperature_c,
        vehicle_speed_kmh, fuel_level_pct, is_fragile, estimated_delivery_minutes, elapsed_minutes,
        event_time
    )) AS versions,
    (
        SELECT coalesce(string_agg(field, ',' ORDER BY field), '')
        FROM differing WHERE differing.event_id = m.event_id
    ) AS differing_fields,
    min(kafka_timestamp) AS first_sent_at,
    max(kafka_timestamp) AS last_sent_at,
    bool_or(is_valid) AND NOT last(is_valid ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
        AS loses_valid_copy
FROM messages m
GROUP BY event_id
HAVING count(*) > 1
