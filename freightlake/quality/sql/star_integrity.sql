WITH stored AS (
    SELECT 'dim_driver' AS table_name, driver_sk::TEXT AS key FROM gold_dim_driver
    UNION ALL SELECT 'dim_vehicle', vehicle_sk::TEXT FROM gold_dim_vehicle
    UNION ALL SELECT 'dim_warehouse', warehouse_sk::TEXT FROM gold_dim_warehouse
    UNION ALL SELECT 'dim_destination', destination_sk::TEXT FROM gold_dim_destination
    UNION ALL SELECT 'dim_status', status_sk::TEXT FROM gold_dim_status
    UNION ALL SELECT 'dim_date', date_sk::TEXT FROM gold_dim_date
    UNION ALL SELECT 'fact_shipment_events', event_id FROM gold_fact_events
), asked AS (
    SELECT 'dim_' || replace(name, '_sk', '') AS table_name, key::TEXT AS key, true AS is_asked
    FROM gold_fact_events UNPIVOT (
        key FOR name IN (driver_sk, vehicle_sk, warehouse_sk, destination_sk, status_sk, date_sk)
    )
    UNION SELECT 'fact_shipment_events', event_id, true FROM gold_fact_events
)
SELECT
    table_name,
    count(copies) AS stored_keys,
    count(*) FILTER (copies IS NULL) AS missing_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (is_asked IS NULL) AS unused_keys
FROM (SELECT *, count(*) AS copies FROM stored GROUP BY ALL) FULL JOIN asked USING (table_name, key)
GROUP BY table_name
