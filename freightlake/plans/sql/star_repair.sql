WITH versions AS (
    SELECT * EXCLUDE (date_sk), count(*) AS stored_rows FROM gold_fact_events GROUP BY ALL
), events AS (
    FROM versions QUALIFY count(*) OVER (PARTITION BY event_id) = 1
), drivers AS (
    FROM (SELECT DISTINCT * FROM gold_dim_driver) QUALIFY count(*) OVER (PARTITION BY driver_sk) = 1
), vehicles AS (
    FROM (SELECT DISTINCT * FROM gold_dim_vehicle)
    QUALIFY count(*) OVER (PARTITION BY vehicle_sk) = 1
), warehouses AS (
    FROM (SELECT DISTINCT * FROM gold_dim_warehouse)
    QUALIFY count(*) OVER (PARTITION BY warehouse_sk) = 1
), destinations AS (
    FROM (SELECT DISTINCT * FROM gold_dim_destination)
    QUALIFY count(*) OVER (PARTITION BY destination_sk) = 1
), statuses AS (
    FROM (SELECT DISTINCT * FROM gold_dim_status) QUALIFY count(*) OVER (PARTITION BY status_sk) = 1
)
SELECT
    event_id, shipment_id, event_timestamp,
    driver_id, vehicle_id, warehouse, destination, status, delivery_progress,
    (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
    hour(event_timestamp AT TIME ZONE 'UTC')::INTEGER AS hour,
    stored_rows,
    (
        list_count([driver_sk, vehicle_sk, warehouse_sk, destination_sk, status_sk])
        - list_count([driver_id, vehicle_id, warehouse, destination, status])
    )::INTEGER AS lost_keys
FROM events
    LEFT JOIN drivers USING (driver_sk)
    LEFT JOIN vehicles USING (vehicle_sk)
    LEFT JOIN warehouses USING (warehouse_sk)
    LEFT JOIN destinations USING (destination_sk)
    LEFT JOIN statuses USING (status_sk)
