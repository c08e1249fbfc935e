SELECT
    cve_id,
    if(response_id IS NULL, 'no_response', coalesce(status::VARCHAR, 'timeout')) AS status_text
FROM (SELECT DISTINCT cve_id FROM kev_entries)
LEFT JOIN (SELECT * FROM ${read_responses} WHERE age = 1) USING (cve_id)
WHERE outcome IS NULL OR outcome = 'failed'
