SELECT * FROM ${checked_bronze}
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
) = 1
