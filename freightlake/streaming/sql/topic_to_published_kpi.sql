WITH newest AS (
    SELECT * FROM ${checked_rows}
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC,
            origin = 'topic' DESC
    ) = 1
), refined AS (
    SELECT * EXCLUDE (origin, is_valid) FROM newest WHERE is_valid
), merged AS (
    SELECT * FROM refined
    UNION ALL BY NAME
    SELECT * FROM silver_shipments ANTI JOIN refined USING (event_id)
)
SELECT * FROM (WITH silver_shipments AS (SELECT * FROM merged) SELECT * FROM ${warehouse_kpi})
