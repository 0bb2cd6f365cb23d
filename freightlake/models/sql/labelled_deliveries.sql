-- The rows that the delay model learns from or is tested on.
SELECT
    event_id,
    kafka_timestamp > (SELECT max(kafka_timestamp) FROM silver_shipments) - INTERVAL 168 HOUR
        AS is_test,
    is_delayed
FROM silver_shipments
WHERE status = 'DELIVERED' AND is_delayed IS NOT NULL
