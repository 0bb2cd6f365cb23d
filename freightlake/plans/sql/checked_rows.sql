-- Bronze rows and the topic's messages, each with Silver's derived columns and its validity.
WITH arrivals AS (
    SELECT *, 'bronze' AS origin FROM bronze_shipments
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_readable), now() AS ingestion_timestamp, 'topic' AS origin
    FROM ${decoded_messages}
)
SELECT *,
    CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(event_time || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
            THEN try_cast(event_time AS TIMESTAMPTZ)
    END AS event_timestamp,
    coalesce(
        list_position([
            'CREATED', 'PICKED_UP', 'IN_TRANSIT', 'ARRIVED_AT_HUB', 'OUT_FOR_DELIVERY', 'DELIVERED'
        ], status),
        0
    )::INTEGER AS delivery_progress,
    elapsed_minutes > estimated_delivery_minutes AS is_delayed,
    if(fuel_level_pct < 15, 'LOW_FUEL', 'NORMAL') AS fuel_risk,
    if(vehicle_speed_kmh > 100, 'HIGH_SPEED', 'NORMAL') AS speed_risk,
    if(temperature_c < 0, 'COLD_RISK', if(temperature_c > 22, 'HEAT_RISK', 'NORMAL'))
        AS temperature_risk,
    coalesce(
        event_id IS NOT NULL AND shipment_id IS NOT NULL AND status IS NOT NULL
        AND fuel_level_pct BETWEEN 0 AND 100 AND vehicle_speed_kmh >= 0,
        false
    ) AS is_valid
FROM arrivals
