WITH fetches AS (
    SELECT
        cve_id, count(*) AS attempts, max(fetched_at) AS last_fetched_at,
        arg_min(outcome, age) AS last_outcome
    FROM ${read_responses}
    GROUP BY cve_id
)
SELECT
    cve_id,
    date_added,
    if(updated_at IS NULL, coalesce(last_outcome, 'never_requested'), 'unscored') AS reason,
    coalesce(attempts, 0) AS response_count,
    last_fetched_at
FROM ${stage_kev} LEFT JOIN ${enrich_cves} USING (cve_id) LEFT JOIN fetches USING (cve_id)
WHERE cvss_base_score IS NULL
