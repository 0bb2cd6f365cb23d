WITH events AS (
    SELECT warehouse, event_date, shipment_id, is_delayed FROM ${dated_events}
), recent AS (
    SELECT days.*, e.shipment_id, e.is_delayed, days.event_date - e.event_date < 7 AS this_week
    FROM (SELECT DISTINCT warehouse, event_date FROM events) days
    JOIN events e
        ON e.warehouse = days.warehouse AND days.event_date - e.event_date BETWEEN 0 AND 13
)
SELECT
    warehouse, event_date,
    count(*) FILTER (this_week) AS events_7d,
    count(DISTINCT shipment_id) FILTER (this_week) AS shipments_7d,
    count(*) FILTER (this_week AND is_delayed) / events_7d AS delay_rate_7d,
    count(*) FILTER (NOT this_week) AS previous_events_7d,
    count(*) FILTER (NOT this_week AND is_delayed) / nullif(previous_events_7d, 0)
        AS previous_delay_rate_7d
FROM recent
GROUP BY warehouse, event_date
