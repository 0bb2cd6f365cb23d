-- Each event once for every active hour of its day, or once if it has no time.
WITH events AS ${dated_events}
SELECT events.* EXCLUDE (hour), active.hour
FROM events
LEFT JOIN (SELECT DISTINCT event_date, hour FROM events) active USING (event_date)
