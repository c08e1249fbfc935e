-- Each id's stored row, then its distinct load rows, numbered in that order.
SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY load_id NULLS FIRST, line_no) AS step
FROM (
    SELECT * FROM breach_events
    UNION ALL BY NAME
    SELECT DISTINCT * RENAME (loaded_at AS ingested_at) FROM ${typed_loads} WHERE NOT rejected
)
