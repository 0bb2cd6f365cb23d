SELECT
    ingestion_timestamp, kafka_topic, kafka_partition,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    count(*) AS row_count,
    count(DISTINCT kafka_offset) AS messages,
    row_count > messages AS is_replayed
FROM bronze_shipments
GROUP BY ingestion_timestamp, kafka_topic, kafka_partition
