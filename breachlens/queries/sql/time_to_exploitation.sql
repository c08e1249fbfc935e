WITH delays AS (
    SELECT listed_on, cvss_severity, listed_on - ${utc_day(published_date)} AS delay
    FROM (SELECT cve_id, min(date_added) AS listed_on FROM kev_entries GROUP BY cve_id)
    JOIN cve_enriched USING (cve_id)
    WHERE published_date IS NOT NULL
)
SELECT
    year(listed_on)::INTEGER AS added_year,
    coalesce(cvss_severity, 'unknown') AS cvss_severity,
    count(*) AS cve_count,
    count(*) FILTER (delay <= 0) AS by_publication_count,
    count(*) FILTER (delay <= 30) AS within_30d_count,
    quantile_cont(delay, 0.5) AS median_days,
    quantile_cont(delay, 0.9) AS p90_days
FROM delays
GROUP BY 1, 2
