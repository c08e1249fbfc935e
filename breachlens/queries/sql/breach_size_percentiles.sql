SELECT
    event_year,
    industry,
    len(sizes) AS sized_count,
    ${percentile(25)} AS p25,
    ${percentile(50)} AS p50,
    ${percentile(75)} AS p75,
    ${percentile(90)} AS p90,
    ${percentile(99)} AS p99,
    sizes[-1]::BIGINT AS max_records
FROM (
    SELECT event_year, industry, list_sort(list(records_affected::HUGEINT)) AS sizes
    FROM ${dated_breaches(breach_events)}
    WHERE records_affected IS NOT NULL
    GROUP BY event_year, industry
)
