SELECT
    grouping(event_year, industry, breach_type)::INTEGER AS summed_over,
    coalesce(event_year, 0) AS event_year,
    coalesce(industry, 'ALL') AS industry,
    coalesce(breach_type, 'ALL') AS breach_type,
    count(*) AS breach_count,
    count(*) FILTER (ransomware_flag) AS ransomware_count,
    count(*) FILTER (mega_breach) AS mega_count,
    try_cast(coalesce(sum(records_affected), 0) AS BIGINT) AS records_total
FROM ${dated_breaches(breach_events)}
GROUP BY CUBE (event_year, industry, breach_type)
HAVING count(*) > 0
