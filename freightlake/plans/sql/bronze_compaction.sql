WITH messages AS (
    SELECT (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS message_date, raw_json, count(*) AS copies
    FROM bronze_shipments
    GROUP BY message_date, raw_json, kafka_partition, kafka_offset
)
SELECT
    message_date,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    sum(coalesce(strlen(raw_json), 0))::BIGINT AS payload_bytes
FROM messages
GROUP BY message_date
