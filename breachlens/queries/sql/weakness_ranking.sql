SELECT
    added_year,
    (row_number() OVER (PARTITION BY added_year ORDER BY count(*) DESC, cwe_id))::INTEGER
        AS weakness_rank,
    cwe_id,
    count(*) AS cve_count,
    count(*) / sum(count(*)) OVER (PARTITION BY added_year) AS year_share,
    count(*) FILTER (attack_vector = 'NETWORK') AS network_count,
    avg(cvss_base_score) AS avg_cvss
FROM (SELECT cve_id, year(date_added)::INTEGER AS added_year FROM ${stage_kev})
JOIN cve_enriched USING (cve_id)
WHERE cwe_id IS NOT NULL
GROUP BY added_year, cwe_id
QUALIFY weakness_rank <= 10
