WITH events AS (
    SELECT *, false AS by_day FROM ${dated_events}
    UNION ALL BY NAME
    SELECT *, true AS by_day FROM ${day_matched_events}
), figures (mart, group_key, by_day, measures, amounts) AS (
    SELECT 'warehouse_kpi', warehouse, by_day,
        ['total_shipments', 'delivered_shipments', 'delayed_events', 'avg_elapsed_minutes'],
        [
            count(DISTINCT shipment_id), count(*) FILTER (status = 'DELIVERED'),
            count(*) FILTER (is_delayed), avg(elapsed_minutes)
        ]
    FROM events GROUP BY warehouse, by_day
    UNION ALL
    SELECT 'driver_kpi', driver_id, by_day,
        ['shipments_handled', 'completed_deliveries', 'avg_speed', 'avg_fuel'],
        [
            count(DISTINCT shipment_id), count(*) FILTER (status = 'DELIVERED'),
            avg(vehicle_speed_kmh), avg(fuel_level_pct)
        ]
    FROM events GROUP BY driver_id, by_day
    UNION ALL
    SELECT 'vehicle_kpi', vehicle_id, by_day,
        ['avg_fuel', 'low_fuel_events', 'high_speed_events'],
        [
            avg(fuel_level_pct), count(*) FILTER (fuel_risk = 'LOW_FUEL'),
            count(*) FILTER (speed_risk = 'HIGH_SPEED')
        ]
    FROM events GROUP BY vehicle_id, by_day
    UNION ALL
    SELECT 'status_kpi', status || ':' || delivery_progress, by_day,
        ['total_events', 'total_shipments'],
        [count(*), count(DISTINCT shipment_id)]
    FROM events GROUP BY status, delivery_progress, by_day
    UNION ALL
    SELECT 'daily_kpi', event_date::TEXT, by_day,
        ['total_events', 'total_shipments', 'delayed_events'],
        [count(*), count(DISTINCT shipment_id), count(*) FILTER (is_delayed)]
    FROM events GROUP BY event_date, by_day
), cells AS (
    SELECT mart, group_key, by_day, unnest(measures) AS measure, unnest(amounts)::DOUBLE AS amount
    FROM figures
    WHERE group_key IS NOT NULL
)
SELECT
    mart, group_key, measure,
    max(amount) FILTER (NOT by_day) AS once_value,
    max(amount) FILTER (by_day) AS day_match_value
FROM cells
GROUP BY mart, group_key, measure
