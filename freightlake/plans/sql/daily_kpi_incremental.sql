WITH refined AS ${silver_first_load}, touched AS (
    SELECT event_timestamp FROM refined
    UNION ALL
    SELECT event_timestamp FROM silver_shipments SEMI JOIN refined USING (event_id)
), days AS (
    SELECT
        (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
        count(*) AS total_events,
        count(DISTINCT shipment_id) AS total_shipments,
        count(*) FILTER (is_delayed) AS delayed_events
    FROM ${silver_merge}
    WHERE event_timestamp IS NOT NULL
    GROUP BY event_date
)
SELECT *,
    EXISTS (SELECT 1 FROM touched WHERE (event_timestamp AT TIME ZONE 'UTC')::DATE = event_date)
        AS is_restated
FROM days
