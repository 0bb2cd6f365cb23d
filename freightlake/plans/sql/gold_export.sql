WITH sizes AS (
    SELECT
        count(*) AS FACT_SHIPMENT_EVENTS,
        count(DISTINCT driver_id) AS DIM_DRIVER,
        count(DISTINCT vehicle_id) AS DIM_VEHICLE,
        count(DISTINCT warehouse) AS DIM_WAREHOUSE,
        count(DISTINCT destination) AS DIM_DESTINATION,
        count(DISTINCT (status, delivery_progress)) AS DIM_STATUS,
        count(DISTINCT date_trunc('hour', event_timestamp AT TIME ZONE 'UTC')) AS DIM_DATE,
        DIM_WAREHOUSE AS WAREHOUSE_KPI,
        DIM_DRIVER AS DRIVER_KPI,
        DIM_VEHICLE AS VEHICLE_KPI,
        DIM_STATUS AS STATUS_KPI,
        count(DISTINCT (event_timestamp AT TIME ZONE 'UTC')::DATE) AS DAILY_KPI
    FROM silver_shipments
)
UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE row_count
