-- The batch report, with the valid messages standing in for Silver.
WITH silver_shipments AS (SELECT * FROM ${checked_messages} WHERE is_valid)
SELECT * FROM ${shipment_state}
