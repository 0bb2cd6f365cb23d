WITH shipments AS (
    SELECT
        first(warehouse ORDER BY place) AS warehouse,
        date_trunc('week', min(event_timestamp) AT TIME ZONE 'UTC')::DATE AS week_start,
        max(delivery_progress) AS furthest,
        unnest([1, 2, 3, 4, 5, 6]) AS stage
    FROM ${shipment_timelines}
    GROUP BY shipment_id
)
SELECT
    warehouse, week_start, stage,
    count(*) FILTER (furthest >= stage) AS reached,
    count(*) FILTER (furthest = stage) AS stopped,
    reached / nullif(count(*) FILTER (stage = 1 OR furthest >= stage - 1), 0) AS conversion
FROM shipments
WHERE warehouse IS NOT NULL
GROUP BY warehouse, week_start, stage
