SELECT
    date_trunc('month', ${utc_day(published_date)})::DATE AS period_start,
    count(*) AS cve_count,
    count(cvss_base_score) AS scored_count,
    avg(cvss_base_score) AS avg_cvss,
    count(*) FILTER (cvss_severity = 'CRITICAL') AS critical_count,
    count(*) FILTER (cvss_severity = 'HIGH') AS high_count,
    count(*) FILTER (cvss_severity = 'MEDIUM') AS medium_count,
    count(*) FILTER (cvss_severity = 'LOW') AS low_count,
    cve_count - critical_count - high_count - medium_count - low_count AS other_count
FROM cve_enriched
WHERE published_date IS NOT NULL
GROUP BY 1
