WITH counted AS (
    SELECT shipment_id, attribute, content, count(*) AS events
    FROM (
        SELECT COLUMNS([
            'shipment_id', 'driver_id', 'vehicle_id', 'warehouse', 'destination', 'is_fragile',
            'estimated_delivery_minutes'
        ])::TEXT
        FROM silver_shipments
    ) UNPIVOT (content FOR attribute IN (COLUMNS(* EXCLUDE (shipment_id))))
    GROUP BY shipment_id, attribute, content
)
SELECT
    shipment_id, attribute,
    count(*) AS distinct_values,
    first(content ORDER BY events DESC, content) AS usual_value,
    (sum(events) - max(events))::BIGINT AS deviating_events
FROM counted
GROUP BY shipment_id, attribute
HAVING count(*) > 1
