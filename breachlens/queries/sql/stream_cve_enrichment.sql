SELECT
    cve_id, response_count, last_outcome, fetched_at AS last_ok_at, published_date, last_modified,
    cvss_base_score, cvss_severity, attack_vector, cwe_id
FROM (
    SELECT cve_id, count(*) AS response_count, arg_min(outcome, age) AS last_outcome
    FROM ${read_responses}
    GROUP BY cve_id
) LEFT JOIN ${last_good_responses} USING (cve_id)
