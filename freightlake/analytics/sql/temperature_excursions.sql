WITH readings AS (
    SELECT *,
        CASE WHEN temperature_c < 0 THEN 'COLD_RISK' WHEN temperature_c > 22 THEN 'HEAT_RISK' END
            AS risk,
        row_number() OVER timeline AS place,
        lead(event_timestamp) OVER timeline AS next_timestamp
    FROM silver_shipments
    WHERE event_timestamp IS NOT NULL AND NOT isnan(temperature_c)
    WINDOW timeline AS (PARTITION BY shipment_id ORDER BY event_timestamp, event_id)
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY shipment_id, risk ORDER BY place) AS run
    FROM readings
    WHERE risk IS NOT NULL
)
SELECT
    shipment_id,
    row_number() OVER (PARTITION BY shipment_id ORDER BY min(place)) AS excursion_no,
    risk,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    last(next_timestamp ORDER BY place) AS next_reading_at,
    count(*) AS readings,
    if(risk = 'COLD_RISK', min(temperature_c), max(temperature_c)) AS extreme_c,
    coalesce(bool_or(is_fragile), false) AS is_fragile
FROM runs
GROUP BY shipment_id, risk, run
