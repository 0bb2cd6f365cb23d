WITH compared AS (
    SELECT event_id, is_valid, s.event_id IS NOT NULL AS is_stored,
        concat_ws(
            ',',
            if(b.destination IS DISTINCT FROM s.destination, 'destination', NULL),
            if(b.driver_id IS DISTINCT FROM s.driver_id, 'driver_id', NULL),
            if(b.elapsed_minutes IS DISTINCT FROM s.elapsed_minutes, 'elapsed_minutes', NULL),
            if(
                b.estimated_delivery_minutes IS DISTINCT FROM s.estimated_delivery_minutes,
                'estimated_delivery_minutes', NULL
            ),
            if(b.event_time IS DISTINCT FROM s.event_time, 'event_time', NULL),
            if(b.fuel_level_pct IS DISTINCT FROM s.fuel_level_pct, 'fuel_level_pct', NULL),
            if(b.is_fragile IS DISTINCT FROM s.is_fragile, 'is_fragile', NULL),
            if(b.shipment_id IS DISTINCT FROM s.shipment_id, 'shipment_id', NULL),
            if(b.status IS DISTINCT FROM s.status, 'status', NULL),
            if(b.temperature_c IS DISTINCT FROM s.temperature_c, 'temperature_c', NULL),
            if(b.vehicle_id IS DISTINCT FROM s.vehicle_id, 'vehicle_id', NULL),
            if(b.vehicle_speed_kmh IS DISTINCT FROM s.vehicle_speed_kmh, 'vehicle_speed_kmh', NULL),
            if(b.warehouse IS DISTINCT FROM s.warehouse, 'warehouse', NULL)
        ) AS changed
    FROM ${newest_copies} b
    LEFT JOIN silver_shipments s USING (event_id)
)
SELECT
    event_id,
    CASE
        WHEN NOT is_stored THEN if(is_valid, 'INSERT', 'SKIP')
        WHEN NOT is_valid THEN 'KEEP_STALE'
        ELSE if(changed = '', 'SAME', 'UPDATE')
    END AS action,
    if(action = 'UPDATE', changed, NULL) AS changed_fields
FROM compared
