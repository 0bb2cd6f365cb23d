WITH cases AS (
    SELECT
        warehouse,
        bool_or(status = 'DELIVERED') AS arrived,
        if(arrived, min(elapsed_minutes) FILTER (status = 'DELIVERED'), max(elapsed_minutes)) // 60
            AS elapsed_hour
    FROM silver_shipments
    WHERE warehouse IS NOT NULL AND elapsed_minutes >= 0
    GROUP BY warehouse, shipment_id
), hours AS (
    SELECT
        warehouse, elapsed_hour,
        (sum(count(*)) OVER (PARTITION BY warehouse ORDER BY elapsed_hour DESC))::BIGINT AS at_risk,
        count(*) FILTER (arrived) AS delivered,
        count(*) FILTER (NOT arrived) AS censored
    FROM cases
    GROUP BY warehouse, elapsed_hour
)
SELECT *,
    product(1 - delivered / at_risk) OVER (PARTITION BY warehouse ORDER BY elapsed_hour)
        AS undelivered_share
FROM hours
