-- How often each status other than DELIVERED is followed by each status, or by nothing.
SELECT status, next_status, count(*) AS moves
FROM ${shipment_timelines}
WHERE status <> 'DELIVERED'
GROUP BY status, next_status
