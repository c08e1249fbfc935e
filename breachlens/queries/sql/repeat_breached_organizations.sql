SELECT
    organization_key,
    count(*) AS breach_count,
    count(DISTINCT event_date) AS breach_days,
    min(event_date) AS first_date,
    max(event_date) AS last_date,
    min(nullif(gap, 0))::INTEGER AS shortest_gap_days,
    max(gap)::INTEGER AS longest_gap_days,
    count(*) FILTER (ransomware_flag) AS ransomware_count
FROM (
    SELECT *, event_date - lag(event_date) OVER (PARTITION BY organization_key ORDER BY event_date) AS gap
    FROM ${dated_breaches(breach_events)}
    WHERE organization_key IS NOT NULL
)
GROUP BY organization_key
HAVING breach_days > 1
