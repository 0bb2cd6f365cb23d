-- Silver with each event's UTC date and hour.
SELECT *,
    (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
    hour(event_timestamp AT TIME ZONE 'UTC')::INTEGER AS hour
FROM silver_shipments
