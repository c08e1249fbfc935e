SELECT
    event_id, load_id, line_no, loaded_at, new.event_date, new.organization, new.records_affected,
    old.records_affected AS stored_records
FROM ${typed_loads} AS new LEFT JOIN breach_events AS old USING (event_id)
WHERE NOT rejected AND new.records_affected >= 1000000
    AND coalesce(old.records_affected, 0) < 1000000
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_id, line_no) = 1
