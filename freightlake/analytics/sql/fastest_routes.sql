WITH RECURSIVE lanes AS (
    SELECT
        warehouse AS origin, destination,
        list_sort(list(elapsed_minutes))[(count(*) + 1) // 2]::BIGINT AS minutes
    FROM silver_shipments
    WHERE status = 'DELIVERED' AND elapsed_minutes > 0 AND warehouse <> destination
    GROUP BY warehouse, destination
), walks (origin, destination, total_minutes, legs) AS (
    SELECT origin, destination, minutes, 1 FROM lanes
    UNION ALL
    SELECT walks.origin, lanes.destination, min(total_minutes + minutes), legs + 1
    FROM walks JOIN lanes ON lanes.origin = walks.destination
    WHERE legs < (SELECT count(DISTINCT origin) FROM lanes)
    GROUP BY walks.origin, lanes.destination, legs
)
SELECT origin, destination, total_minutes, legs, minutes AS direct_minutes
FROM walks LEFT JOIN lanes USING (origin, destination)
WHERE origin <> destination
QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY total_minutes, legs) = 1
