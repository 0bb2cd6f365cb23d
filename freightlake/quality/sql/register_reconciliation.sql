WITH booked AS (
    SELECT shipment_id, count(DISTINCT created_at) AS bookings, max(created_at) AS last_booked_at
    FROM shipment_register
    WHERE created_at <= (SELECT max(kafka_timestamp) FROM silver_shipments)
    GROUP BY shipment_id
), seen AS (
    SELECT shipment_id, count(*) AS events, max(event_timestamp) AS last_event_at
    FROM silver_shipments
    GROUP BY shipment_id
)
SELECT
    shipment_id,
    CASE
        WHEN events IS NULL THEN 'NEVER_SEEN'
        WHEN bookings IS NULL THEN 'NOT_BOOKED'
        WHEN bookings > 1 THEN 'REUSED_ID'
    END AS finding,
    coalesce(bookings, 0) AS bookings,
    coalesce(events, 0) AS events,
    last_booked_at,
    last_event_at
FROM booked FULL JOIN seen USING (shipment_id)
WHERE finding IS NOT NULL
