-- Arguments: the catalog, the enrichment table and the last month.
WITH listed AS (SELECT max(date_added) AS day FROM $1 GROUP BY cve_id)
SELECT
    period_start,
    (SELECT count(*) FROM listed WHERE date_trunc('month', day) = period_start) AS kev_added_count,
    (SELECT count(*) FROM listed WHERE day - period_start BETWEEN 0 AND 29) AS kev_added_30d,
    (SELECT count(*) FROM listed WHERE day - period_start BETWEEN 0 AND 89) AS kev_added_90d,
    (
        SELECT sum(cvss_base_score * 10)::DOUBLE / (count(cvss_base_score) * 10)
        FROM $2
        WHERE date_trunc('month', ${utc_day(published_date)}) = period_start
    ) AS avg_cvss_recent
FROM ${month_starts($3)}
