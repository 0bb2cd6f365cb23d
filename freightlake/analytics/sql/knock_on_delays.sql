WITH RECURSIVE late AS (
    SELECT * FROM silver_shipments
    WHERE status = 'DELIVERED' AND is_delayed AND event_timestamp IS NOT NULL
), parents AS MATERIALIZED (
    SELECT
        child.event_id, child.shipment_id,
        last(parent.event_id ORDER BY parent.event_timestamp, parent.event_id) AS parent_event_id
    FROM late child
    LEFT JOIN late parent
        ON parent.event_timestamp < child.event_timestamp
        AND parent.event_timestamp >= child.event_timestamp - INTERVAL 24 HOUR
        AND (parent.driver_id = child.driver_id OR parent.vehicle_id = child.vehicle_id)
    GROUP BY child.event_id, child.shipment_id
), chains AS (
    SELECT *, event_id AS root_event_id, 0::BIGINT AS depth
    FROM parents WHERE parent_event_id IS NULL
    UNION ALL
    SELECT parents.*, root_event_id, depth + 1
    FROM chains JOIN parents ON parents.parent_event_id = chains.event_id
)
SELECT *, count(*) OVER (PARTITION BY root_event_id) AS root_deliveries FROM chains
