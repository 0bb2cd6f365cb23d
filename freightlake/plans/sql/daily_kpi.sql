SELECT
    event_date,
    year(event_date)::INTEGER AS year,
    month(event_date)::INTEGER AS month,
    day(event_date)::INTEGER AS day,
    count(*) AS total_events,
    count(DISTINCT shipment_id) AS total_shipments,
    count(*) FILTER (is_delayed) AS delayed_events
FROM ${dated_events}
WHERE event_date IS NOT NULL
GROUP BY event_date
