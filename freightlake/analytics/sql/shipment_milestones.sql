SELECT
    shipment_id,
    min(event_timestamp) FILTER (status = 'CREATED') AS created_at,
    min(event_timestamp) FILTER (status = 'PICKED_UP') AS picked_up_at,
    min(event_timestamp) FILTER (status = 'IN_TRANSIT') AS in_transit_at,
    min(event_timestamp) FILTER (status = 'ARRIVED_AT_HUB') AS arrived_at_hub_at,
    min(event_timestamp) FILTER (status = 'OUT_FOR_DELIVERY') AS out_for_delivery_at,
    min(event_timestamp) FILTER (status = 'DELIVERED') AS delivered_at,
    (6 - list_count([
        created_at, picked_up_at, in_transit_at, arrived_at_hub_at,
        out_for_delivery_at, delivered_at
    ]))::INTEGER AS missing_stages,
    (epoch_us(delivered_at) - epoch_us(created_at)) / 60e6 AS delivery_minutes,
    count(*) AS total_events
FROM silver_shipments
GROUP BY shipment_id
