WITH outcomes AS (
    SELECT
        (ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS ingestion_date,
        event_id <> '' AND shipment_id <> '' AND driver_id <> '' AND vehicle_id <> ''
            AS ids_present,
        kafka_key = shipment_id AS key_matches,
        delivery_progress > 0 AS status_known,
        temperature_c BETWEEN -10 AND 25 AS temperature_range,
        vehicle_speed_kmh BETWEEN 0 AND 110 AS speed_range,
        fuel_level_pct BETWEEN 5 AND 100 AS fuel_range,
        estimated_delivery_minutes BETWEEN 120 AND 1440 AS estimate_range,
        elapsed_minutes >= 0 AS elapsed_range,
        event_timestamp IS NOT NULL AS time_readable
    FROM ${checked_bronze}
)
SELECT
    ingestion_date, rule_name,
    count(*) AS checked_rows,
    count(*) FILTER (passed IS NOT true) AS failed_rows,
    failed_rows / checked_rows AS failure_rate
FROM outcomes UNPIVOT INCLUDE NULLS (passed FOR rule_name IN (COLUMNS(* EXCLUDE (ingestion_date))))
GROUP BY ingestion_date, rule_name
