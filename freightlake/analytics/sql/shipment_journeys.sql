WITH numbered AS (
    SELECT *,
        place = 1 OR status = 'CREATED' AS is_start,
        count(*) FILTER (is_start) OVER (PARTITION BY shipment_id ORDER BY place) AS journey_no
    FROM ${shipment_timelines}
), journeys AS (
    SELECT
        shipment_id, journey_no,
        min(event_timestamp) AS started_at,
        max(event_timestamp) AS ended_at,
        count(*) AS events,
        string_agg(status, '>' ORDER BY place) FILTER (is_start OR status <> previous_status)
            AS status_path,
        bool_or(status = 'DELIVERED') AS is_delivered
    FROM numbered
    GROUP BY shipment_id, journey_no
)
SELECT *, count(*) OVER (PARTITION BY status_path) AS journeys_on_path FROM journeys
