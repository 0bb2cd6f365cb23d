SELECT
    vehicle_id,
    count(*) AS events,
    count(*) FILTER (event_timestamp IS NULL) AS unreadable,
    count(*) FILTER (event_timestamp > kafka_timestamp + INTERVAL 5 MINUTE) AS ahead,
    count(*) FILTER (event_timestamp < kafka_timestamp - INTERVAL (365 * 24) HOUR) AS was_reset,
    (unreadable + ahead + was_reset) / events AS fault_rate
FROM silver_shipments
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
HAVING fault_rate > 0
