WITH copies AS (
    SELECT * EXCLUDE (is_valid), true AS is_streamed FROM ${checked_bronze} WHERE is_valid
    UNION ALL BY NAME
    SELECT *, false AS is_streamed FROM silver_shipments
)
SELECT * EXCLUDE (is_streamed) FROM copies
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC, is_streamed DESC
) = 1
