WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY vehicle_id ORDER BY event_timestamp, event_id) AS place,
        row_number() OVER (PARTITION BY vehicle_id, driver_id ORDER BY event_timestamp, event_id)
            AS own_place
    FROM silver_shipments
    WHERE vehicle_id IS NOT NULL AND driver_id IS NOT NULL AND event_timestamp IS NOT NULL
), runs AS (
    SELECT
        vehicle_id, driver_id,
        min(place) AS first_place, min(event_timestamp) AS valid_from, count(*) AS events
    FROM placed
    GROUP BY vehicle_id, driver_id, place - own_place
)
SELECT
    vehicle_id,
    row_number() OVER history AS version_no,
    driver_id,
    valid_from,
    lead(valid_from) OVER history AS valid_to,
    valid_to IS NULL AS is_current,
    events
FROM runs
WINDOW history AS (PARTITION BY vehicle_id ORDER BY first_place)
