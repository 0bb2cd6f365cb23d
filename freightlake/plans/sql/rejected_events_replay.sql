WITH quarantined AS (
    SELECT DISTINCT *, CASE WHEN json_valid(raw_json) THEN raw_json::JSON END AS j
    FROM bronze_shipments SEMI JOIN ${rejected_events} USING (kafka_partition, kafka_offset)
), repaired AS (
    SELECT
        kafka_timestamp, kafka_partition, kafka_offset, event_id, status,
        coalesce(shipment_id, kafka_key) AS shipment_id,
        coalesce(
            fuel_level_pct,
            try_cast(regexp_extract(j -> 'fuel_level_pct', '^"([0-9]{1,9})"$', 1) AS INTEGER)
        ) AS fuel_level_pct,
        coalesce(
            vehicle_speed_kmh,
            try_cast(regexp_extract(j -> 'vehicle_speed_kmh', '^"([0-9]{1,9})"$', 1) AS INTEGER)
        ) AS vehicle_speed_kmh
    FROM quarantined
)
SELECT
    r.kafka_partition, r.kafka_offset, r.event_id,
    r.shipment_id, r.fuel_level_pct, r.vehicle_speed_kmh,
    CASE
        WHEN (
            r.event_id || r.shipment_id || r.status IS NOT NULL
            AND r.fuel_level_pct BETWEEN 0 AND 100 AND r.vehicle_speed_kmh >= 0
        ) IS NOT TRUE THEN 'REJECTED'
        WHEN s.event_id IS NULL THEN 'INSERTED'
        WHEN (s.kafka_timestamp, s.kafka_partition, s.kafka_offset)
            > (r.kafka_timestamp, r.kafka_partition, r.kafka_offset) THEN 'SUPERSEDED'
        ELSE 'REPLACED'
    END AS outcome,
    if(outcome IN ('INSERTED', 'REPLACED'), r.kafka_offset, s.kafka_offset) AS silver_offset,
    if(
        outcome IN ('INSERTED', 'REPLACED'),
        if(r.fuel_level_pct < 15, 'LOW_FUEL', 'NORMAL'),
        s.fuel_risk
    ) AS silver_fuel_risk
FROM repaired AS r LEFT JOIN silver_shipments AS s ON r.event_id = s.event_id
