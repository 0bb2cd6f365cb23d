WITH RECURSIVE uses AS (
    SELECT DISTINCT driver_id, vehicle_id FROM silver_shipments
    WHERE driver_id <> '' AND vehicle_id <> ''
), links (from_type, from_id, to_type, to_id) AS (
    SELECT 'driver', driver_id, 'vehicle', vehicle_id FROM uses
    UNION ALL
    SELECT 'vehicle', vehicle_id, 'driver', driver_id FROM uses
), reached (driver_id, member_type, member_id) AS (
    SELECT driver_id, 'driver', driver_id FROM uses
    UNION
    SELECT driver_id, to_type, to_id
    FROM reached JOIN links ON member_type = from_type AND member_id = from_id
), members AS (
    SELECT member_type, member_id, min(driver_id) AS pool_id
    FROM reached
    GROUP BY member_type, member_id
)
SELECT *,
    count(*) FILTER (member_type = 'driver') OVER (PARTITION BY pool_id) AS pool_drivers,
    count(*) FILTER (member_type = 'vehicle') OVER (PARTITION BY pool_id) AS pool_vehicles
FROM members
