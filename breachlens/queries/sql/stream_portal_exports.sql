WITH records AS (
    SELECT file_id, count(*) - 1 AS total FROM ${portal_records} GROUP BY file_id
), converted AS (
    SELECT file_id, count(*) AS kept, count(*) FILTER (regexp_matches(event_id, '-dup\d+$'))
        AS suffixed
    FROM ${convert_disclosures}
    GROUP BY file_id
)
SELECT
    file_id,
    usable,
    if(usable, total, 0) AS record_count,
    coalesce(kept, 0) AS converted_count,
    record_count - converted_count AS undated_count,
    coalesce(suffixed, 0) AS suffixed_count
FROM ${portal_roles} LEFT JOIN records USING (file_id) LEFT JOIN converted USING (file_id)
