SELECT
    cve_id,
    CASE
        WHEN old.cvss_base_score IS NULL THEN 'scored'
        WHEN new.cvss_base_score IS NULL THEN 'unscored'
        WHEN new.cvss_base_score > old.cvss_base_score THEN 'raised'
        ELSE 'lowered'
    END AS change_kind,
    old.cvss_base_score AS old_score,
    new.cvss_base_score AS new_score,
    old.cvss_severity AS old_severity,
    new.cvss_severity AS new_severity
FROM cve_enriched AS old JOIN ${enrich_cves} AS new USING (cve_id)
WHERE old.cvss_base_score IS DISTINCT FROM new.cvss_base_score
