WITH onsets AS (
    SELECT * FROM silver_shipments
    WHERE is_delayed AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp, event_id) = 1
), outcomes AS (
    SELECT warehouse, status,
        EXISTS (
            SELECT 1 FROM silver_shipments later
            WHERE later.shipment_id = onsets.shipment_id
                AND later.status = 'DELIVERED'
                AND later.event_timestamp >= onsets.event_timestamp
        ) AS arrived
    FROM onsets
    WHERE warehouse IS NOT NULL
)
SELECT
    warehouse, status,
    count(*) AS shipments,
    count(*) / sum(count(*)) OVER (PARTITION BY warehouse) AS share_of_warehouse,
    count(*) FILTER (arrived) AS delivered
FROM outcomes
GROUP BY warehouse, status
