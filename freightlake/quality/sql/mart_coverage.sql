WITH verdicts AS (
    SELECT
        shipment_id,
        warehouse IS NULL AS warehouse_kpi,
        driver_id IS NULL AS driver_kpi,
        vehicle_id IS NULL AS vehicle_kpi,
        false AS status_kpi,
        event_timestamp IS NULL AS daily_kpi
    FROM silver_shipments
)
SELECT
    mart,
    count(*) FILTER (NOT dropped) AS counted_events,
    count(*) FILTER (dropped) AS dropped_events,
    count(DISTINCT shipment_id) FILTER (dropped) AS affected_shipments,
    count(DISTINCT shipment_id) - count(DISTINCT shipment_id) FILTER (NOT dropped)
        AS hidden_shipments
FROM verdicts UNPIVOT (dropped FOR mart IN (COLUMNS(* EXCLUDE (shipment_id))))
GROUP BY mart
