WITH shipments AS (
    SELECT
        first(warehouse ORDER BY place) AS home,
        (min(event_timestamp) AT TIME ZONE 'UTC')::DATE AS opens,
        (min(event_timestamp) FILTER (status = 'DELIVERED') AT TIME ZONE 'UTC')::DATE AS closes
    FROM ${shipment_timelines}
    GROUP BY shipment_id
    HAVING home IS NOT NULL
), shipment_days AS (
    SELECT *,
        unnest((SELECT list_distinct(list(opens) || list(closes)) FROM shipments)) AS event_date
    FROM shipments
)
SELECT
    home AS warehouse, event_date,
    count(*) FILTER (opens = event_date) AS opened,
    count(*) FILTER (closes = event_date) AS closed,
    count(*) FILTER (opens <= event_date AND (closes IS NULL OR closes > event_date)) AS open_at_end
FROM shipment_days
GROUP BY home, event_date
