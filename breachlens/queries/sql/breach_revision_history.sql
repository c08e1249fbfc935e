WITH starts AS (
    SELECT *
    FROM (
        SELECT *, struct_pack(event_date, industry, breach_type, records_affected) AS content
        FROM ${breach_timeline}
    )
    QUALIFY step = 1
        OR lag(content) OVER (PARTITION BY event_id ORDER BY step) IS DISTINCT FROM content
)
SELECT
    event_id,
    (row_number() OVER history)::INTEGER AS version_no,
    event_date, industry, breach_type, records_affected,
    ingested_at AS valid_from,
    lead(ingested_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY event_id ORDER BY step)
