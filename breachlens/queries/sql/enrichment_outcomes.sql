SELECT
    coalesce(outcome, 'failed') AS outcome,
    if(response_id IS NULL, 'no_response', coalesce(status::VARCHAR, 'timeout')) AS status_text,
    count(*) AS cve_count
FROM (SELECT DISTINCT cve_id FROM kev_entries)
LEFT JOIN (SELECT * FROM ${read_responses} WHERE age = 1) USING (cve_id)
GROUP BY 1, 2
