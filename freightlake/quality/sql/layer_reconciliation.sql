WITH fates AS (
    SELECT
        (ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS ingestion_date,
        CASE
            WHEN row_number() OVER (PARTITION BY kafka_partition, kafka_offset) > 1 THEN 'replayed'
            WHEN event_id IS NULL THEN 'unidentified'
            WHEN rank() OVER (
                PARTITION BY event_id
                ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
            ) > 1 THEN 'superseded'
            WHEN is_valid THEN 'accepted'
            ELSE 'invalid'
        END AS fate
    FROM ${checked_bronze}
)
SELECT
    ingestion_date,
    count(*) AS bronze_rows,
    count(*) FILTER (fate = 'replayed') AS replayed_rows,
    count(*) FILTER (fate = 'unidentified') AS unidentified_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'accepted') AS accepted_rows,
    count(*) FILTER (fate = 'invalid') AS invalid_rows
FROM fates
GROUP BY ingestion_date
