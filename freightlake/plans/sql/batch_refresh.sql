-- The export's counts, with the merged table standing in for the stored one.
WITH merged AS ${silver_merge}
SELECT * FROM (
    WITH silver_shipments AS (SELECT * FROM merged)
    SELECT * FROM ${gold_export}
    UNION ALL
    SELECT 'SILVER_SHIPMENTS', count(*) FROM silver_shipments
)
