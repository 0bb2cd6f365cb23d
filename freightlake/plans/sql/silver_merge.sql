WITH refined AS ${silver_first_load}
SELECT * FROM refined
UNION ALL BY NAME
SELECT * FROM silver_shipments WHERE event_id NOT IN (SELECT event_id FROM refined)
