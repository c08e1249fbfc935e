WITH pool AS (
    SELECT event_id, file_id FROM ${convert_disclosures}
    UNION ALL
    SELECT event_id, NULL FROM breach_events
), bases AS (
    SELECT event_id AS base_id, bool_or(file_id IS NULL) AS base_stored, count(file_id)
        AS base_files
    FROM pool
    GROUP BY ALL
), suffixed AS (
    SELECT
        regexp_replace(event_id, '-dup[0-9]+$', '') AS base_id,
        count(DISTINCT event_id) AS suffixed_ids,
        count(DISTINCT file_id) AS suffixed_files
    FROM pool
    WHERE regexp_matches(event_id, '-dup[0-9]+$')
    GROUP BY ALL
)
SELECT base_id, suffixed_ids, base_stored, base_files, suffixed_files
FROM bases JOIN suffixed USING (base_id)
