-- Every message with its payload fields; a field of the wrong JSON type is null.
WITH texts AS (
    SELECT *, decode(msg_value) AS raw_json FROM shipment_messages
), objects AS (
    SELECT *,
        CASE WHEN json_valid(raw_json) THEN
            CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END
        END AS j
    FROM texts
), integers AS (
    SELECT *,
        [
            CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT')
                THEN try_cast(value::TEXT AS INTEGER) END
            FOR value IN json_extract(j, [
                'vehicle_speed_kmh', 'fuel_level_pct',
                'estimated_delivery_minutes', 'elapsed_minutes'
            ])
        ] AS whole
    FROM objects
)
SELECT
    decode(msg_key) AS kafka_key,
    raw_json,
    msg_topic AS kafka_topic,
    msg_partition AS kafka_partition,
    msg_offset AS kafka_offset,
    msg_timestamp AS kafka_timestamp,
    j ->> 'event_id' AS event_id,
    j ->> 'shipment_id' AS shipment_id,
    j ->> 'driver_id' AS driver_id,
    j ->> 'vehicle_id' AS vehicle_id,
    j ->> 'warehouse' AS warehouse,
    j ->> 'destination' AS destination,
    j ->> 'status' AS status,
    CASE WHEN json_type(j, 'temperature_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR (j ->> 'temperature_c') SIMILAR TO 'NaN|[+-]?Infinity|[+-]INF'
        THEN (j ->> 'temperature_c')::DOUBLE END AS temperature_c,
    whole[1] AS vehicle_speed_kmh,
    whole[2] AS fuel_level_pct,
    CASE WHEN json_type(j, 'is_fragile') = 'BOOLEAN'
        THEN (j ->> 'is_fragile')::BOOLEAN END AS is_fragile,
    whole[3] AS estimated_delivery_minutes,
    whole[4] AS elapsed_minutes,
    j ->> 'event_time' AS event_time,
    j IS NOT NULL AS is_readable
FROM integers
