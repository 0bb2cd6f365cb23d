-- The payload of every scan that has a booking.
SELECT
    s.event_id, s.shipment_id, b.driver_id, b.vehicle_id, b.warehouse, b.destination, s.status,
    s.temperature_c, s.vehicle_speed_kmh, s.fuel_level_pct, b.is_fragile,
    b.estimated_delivery_minutes,
    ((epoch_us(s.scanned_at) - epoch_us(b.created_at)) // 60000000)::INTEGER AS elapsed_minutes,
    replace(strftime(s.scanned_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS event_time
FROM (SELECT DISTINCT * FROM shipment_scans) s
ASOF JOIN shipment_register b ON s.shipment_id = b.shipment_id AND s.scanned_at >= b.created_at
