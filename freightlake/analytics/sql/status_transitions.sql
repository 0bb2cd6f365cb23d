SELECT
    event_id, shipment_id, event_timestamp, status, delivery_progress, previous_status,
    delivery_progress = previous_progress + 1 AS is_valid_step
FROM ${shipment_timelines}
