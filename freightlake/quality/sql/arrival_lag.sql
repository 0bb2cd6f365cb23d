WITH messages AS (
    SELECT DISTINCT
        kafka_timestamp, kafka_partition, kafka_offset, ingestion_timestamp, shipment_id,
        event_timestamp
    FROM ${checked_bronze}
    WHERE event_timestamp IS NOT NULL
), lags AS (
    SELECT *,
        (epoch_us(ingestion_timestamp) - epoch_us(event_timestamp)) / 1e6 AS seconds,
        max(event_timestamp) OVER (
            PARTITION BY shipment_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset
        ) AS latest_sent
    FROM messages
), days AS (
    SELECT
        (ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS ingestion_date,
        count(*) AS messages,
        list_sort(list(seconds)) AS sorted,
        count(shipment_id) FILTER (event_timestamp < latest_sent) AS out_of_order
    FROM lags
    GROUP BY ingestion_date
), interpolated AS (
    SELECT *,
        [
            sorted[floor(p)::INTEGER + 1]
                + (sorted[ceil(p)::INTEGER + 1] - sorted[floor(p)::INTEGER + 1]) * (p - floor(p))
            FOR p IN [0.5e0 * (messages - 1), 0.95e0 * (messages - 1)]
        ] AS quantiles
    FROM days
)
SELECT
    ingestion_date, messages,
    quantiles[1] AS median_lag_seconds,
    quantiles[2] AS p95_lag_seconds,
    sorted[-1] AS max_lag_seconds,
    out_of_order
FROM interpolated
