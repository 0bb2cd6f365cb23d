WITH weekly AS (
    SELECT * FROM ${checked_bronze}
    QUALIFY row_number() OVER (
        PARTITION BY event_id, date_trunc('week', ingestion_timestamp AT TIME ZONE 'UTC')
        ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
    ) = 1
), last_kept AS (
    SELECT * EXCLUDE (is_valid) FROM weekly
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp DESC) = 1
)
SELECT * FROM last_kept
UNION ALL BY NAME
SELECT * FROM silver_shipments WHERE event_id NOT IN (SELECT event_id FROM last_kept)
