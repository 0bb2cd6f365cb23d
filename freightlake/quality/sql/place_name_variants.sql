WITH spellings AS (
    SELECT role, spelling, count(*) AS events
    FROM (SELECT warehouse, destination FROM silver_shipments)
        UNPIVOT (spelling FOR role IN (warehouse, destination))
    GROUP BY role, spelling
)
SELECT *, first(spelling) OVER place AS usual_spelling, first(events) OVER place AS usual_events
FROM spellings
WINDOW place AS (
    PARTITION BY role, nfc_normalize(lower(trim(regexp_replace(spelling, '[\s\pZ]+', ' ', 'g'))))
    ORDER BY events DESC, spelling
)
QUALIFY spelling <> usual_spelling
