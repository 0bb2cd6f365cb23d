WITH loads AS (
    SELECT
        vehicle_id, shipment_id,
        epoch_us(min(event_timestamp)) AS starts,
        epoch_us(max(event_timestamp)) AS ends
    FROM silver_shipments
    WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL AND delivery_progress >= 2
    GROUP BY vehicle_id, shipment_id
), compared AS (
    SELECT *,
        max(ends) OVER (
            PARTITION BY vehicle_id ORDER BY starts, shipment_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_to,
        greatest(ends - greatest(starts, covered_to), 0) AS newly_covered,
        (
            SELECT count(*) FROM loads other
            WHERE other.vehicle_id = own.vehicle_id
                AND own.starts BETWEEN other.starts AND other.ends
        ) AS on_board
    FROM loads own
)
SELECT
    vehicle_id,
    count(*) AS loads,
    count(*) FILTER (covered_to IS NULL OR starts > covered_to) AS busy_periods,
    sum(newly_covered) / 3600e6 AS busy_hours,
    max(on_board) AS peak_loads,
    sum(newly_covered) / nullif(max(ends) - min(starts), 0) AS utilisation
FROM compared
GROUP BY vehicle_id
