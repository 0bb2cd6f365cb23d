WITH seen AS (
    SELECT kafka_partition, kafka_offset FROM bronze_shipments
    UNION
    SELECT msg_partition, msg_offset FROM shipment_messages
), neighbours AS (
    SELECT
        kafka_partition,
        lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1
            AS gap_start,
        kafka_offset - 1 AS gap_end
    FROM seen
)
SELECT *, gap_end - gap_start + 1 AS missing_messages FROM neighbours WHERE gap_start <= gap_end
