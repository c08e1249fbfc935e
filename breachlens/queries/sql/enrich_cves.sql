WITH found AS (
    SELECT * FROM ${last_good_responses} WHERE cve_id IN (SELECT cve_id FROM kev_entries)
)
SELECT * FROM cve_enriched ANTI JOIN found USING (cve_id)
UNION ALL
SELECT
    cve_id, found.published_date, found.last_modified, found.cvss_base_score, found.cvss_severity,
    found.attack_vector, found.cwe_id, coalesce(updated_at, first_ok_at)
FROM found LEFT JOIN cve_enriched USING (cve_id)
