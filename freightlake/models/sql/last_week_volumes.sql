-- What the forecast is compared with: the actual volumes, and the mean of the 35 days before them.
WITH created AS (
    SELECT
        warehouse,
        (SELECT (max(kafka_timestamp) AT TIME ZONE 'UTC')::DATE FROM silver_shipments) AS last_date,
        event_date,
        unnest([0, 1, 2, 3, 4, 5, 6]) AS days_back
    FROM ${dated_events}
    WHERE status = 'CREATED' AND warehouse IS NOT NULL
)
SELECT
    warehouse,
    last_date - days_back AS forecast_date,
    count(*) FILTER (event_date = last_date - days_back) AS actual_shipments,
    count(*) FILTER (last_date - event_date BETWEEN 7 AND 41) / 35 AS history_mean
FROM created
GROUP BY warehouse, forecast_date
HAVING history_mean > 0
