WITH last_lines AS (
    SELECT
        event_id, load_id, line_no, step,
        struct_pack(
            event_date, organization, industry, breach_type, records_affected,
            location, description, source_url
        ) AS content
    FROM ${breach_timeline}
    QUALIFY step = max(step) OVER (PARTITION BY event_id, load_id)
), effects AS (
    SELECT
        load_id,
        line_no,
        CASE
            WHEN lag(step) OVER history IS NULL THEN 'inserted'
            WHEN lag(content) OVER history IS NOT DISTINCT FROM content THEN 'unchanged'
            ELSE 'updated'
        END AS effect
    FROM last_lines
    WINDOW history AS (PARTITION BY event_id ORDER BY step)
)
SELECT
    load_id,
    count(*) AS submitted,
    count(*) FILTER (line.rejected) AS rejected,
    count(*) FILTER (NOT line.rejected AND effect IS NULL) AS superseded,
    count(*) FILTER (effect = 'inserted') AS inserted,
    count(*) FILTER (effect = 'updated') AS updated,
    count(*) FILTER (effect = 'unchanged') AS unchanged
FROM ${parse_breach_loads} AS line LEFT JOIN effects USING (load_id, line_no)
GROUP BY load_id
