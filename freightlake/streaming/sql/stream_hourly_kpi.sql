SELECT
    warehouse,
    date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(DISTINCT event_id) AS total_events,
    count(DISTINCT shipment_id) AS total_shipments,
    count(DISTINCT event_id) FILTER (status = 'DELIVERED') AS delivered_events,
    count(DISTINCT event_id) FILTER (is_delayed) AS delayed_events
FROM ${checked_bronze}
WHERE is_valid AND warehouse IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY warehouse, hour_start
