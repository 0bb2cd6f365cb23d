WITH steps AS (
    SELECT
        warehouse, status AS from_status, next_status AS to_status,
        count(*) AS step_count,
        list_sort(list(epoch_us(next_timestamp) - epoch_us(event_timestamp))) AS waits
    FROM ${shipment_timelines}
    WHERE warehouse IS NOT NULL AND next_timestamp IS NOT NULL
    GROUP BY warehouse, from_status, to_status
), interpolated AS (
    SELECT *,
        [
            waits[floor(p)::INTEGER + 1]
                + (waits[ceil(p)::INTEGER + 1] - waits[floor(p)::INTEGER + 1]) * (p - floor(p))
            FOR p IN [0.5e0 * (step_count - 1), 0.9e0 * (step_count - 1)]
        ] AS quantiles
    FROM steps
)
SELECT
    warehouse, from_status, to_status, step_count,
    list_sum(waits) / step_count / 60e6 AS avg_minutes,
    quantiles[1] / 60e6 AS median_minutes,
    quantiles[2] / 60e6 AS p90_minutes
FROM interpolated
