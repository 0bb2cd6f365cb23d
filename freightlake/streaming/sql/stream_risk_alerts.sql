WITH risks AS (
    SELECT event_id, shipment_id,
        unnest([fuel_risk, speed_risk, temperature_risk, if(is_delayed, 'DELAYED', 'NORMAL')])
            AS alert
    FROM ${checked_messages}
    WHERE is_valid
)
SELECT DISTINCT * FROM risks WHERE alert <> 'NORMAL'
