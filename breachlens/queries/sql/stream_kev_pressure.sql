WITH merged_catalog AS ${ingest_kev}
SELECT * EXCLUDE (avg_cvss_recent)
FROM ${monthly_pressure(merged_catalog, cve_enriched, '2024-06-01')}
