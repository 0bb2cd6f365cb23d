WITH objects AS MATERIALIZED (
    SELECT DISTINCT kafka_timestamp, kafka_partition, kafka_offset, raw_json
    FROM bronze_shipments
    WHERE CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' END
), fields AS (
    SELECT
        kafka_timestamp, kafka_partition, kafka_offset,
        unnest(json_keys(raw_json)) AS field_name,
        unnest(json_type(raw_json, '$.*')) AS json_type
    FROM objects
)
SELECT
    field_name,
    CASE
        WHEN json_type = 'VARCHAR' THEN 'string'
        WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type)
    END AS json_kind,
    field_name IN (
        'event_id', 'shipment_id', 'driver_id', 'vehicle_id', 'warehouse', 'destination', 'status',
        'temperature_c', 'vehicle_speed_kmh', 'fuel_level_pct', 'is_fragile',
        'estimated_delivery_minutes', 'elapsed_minutes', 'event_time'
    ) AS is_declared,
    count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
    min(kafka_timestamp) AS first_seen_at,
    max(kafka_timestamp) AS last_seen_at
FROM fields
GROUP BY field_name, json_kind
