WITH deliveries AS (
    SELECT event_id AS delivery_event_id, shipment_id, event_timestamp AS delivered_at
    FROM silver_shipments
    WHERE status = 'DELIVERED' AND event_timestamp IS NOT NULL
), pickups AS (
    SELECT shipment_id, event_timestamp, max(event_id) AS event_id
    FROM silver_shipments
    WHERE status = 'PICKED_UP' AND event_timestamp IS NOT NULL
    GROUP BY shipment_id, event_timestamp
), latest AS (
    SELECT d.*, p.event_id, p.event_timestamp,
        (epoch_us(delivered_at) - epoch_us(p.event_timestamp)) / 60e6 AS minutes
    FROM deliveries d
    ASOF LEFT JOIN pickups p ON d.shipment_id = p.shipment_id AND delivered_at >= p.event_timestamp
)
SELECT
    delivery_event_id, shipment_id, delivered_at,
    if(minutes <= 48 * 60, event_id, NULL) AS pickup_event_id,
    if(minutes <= 48 * 60, event_timestamp, NULL) AS picked_up_at,
    if(minutes <= 48 * 60, minutes, NULL) AS road_minutes
FROM latest
