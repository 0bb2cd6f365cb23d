SELECT
    kafka_partition AS msg_partition,
    kafka_offset AS msg_offset,
    CASE
        WHEN coalesce(raw_json, '') = '' THEN 'EMPTY'
        WHEN NOT is_readable THEN 'UNREADABLE'
        WHEN event_id IS NULL OR shipment_id IS NULL OR status IS NULL THEN 'MISSING_FIELD'
        WHEN fuel_level_pct IS NULL OR fuel_level_pct NOT BETWEEN 0 AND 100 THEN 'BAD_FUEL'
        WHEN vehicle_speed_kmh IS NULL OR vehicle_speed_kmh < 0 THEN 'BAD_SPEED'
    END AS problem,
    raw_json
FROM ${decoded_messages}
WHERE problem IS NOT NULL
