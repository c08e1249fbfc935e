SELECT
    coalesce(nullif(lower(trim(vendor_project, ' ')), ''), 'unknown') AS vendor_key,
    count(*) AS cve_count,
    count(DISTINCT product) AS product_count,
    count(*) FILTER (known_ransomware_campaign_use) AS ransomware_count,
    count(cvss_base_score) AS scored_count,
    avg(cvss_base_score) AS avg_cvss,
    max(cvss_base_score) AS max_cvss,
    max(date_added) AS last_added
FROM ${stage_kev} LEFT JOIN cve_enriched USING (cve_id)
GROUP BY 1
