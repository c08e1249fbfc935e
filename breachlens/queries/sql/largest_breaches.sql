SELECT
    event_year,
    industry,
    (row_number() OVER (peers ORDER BY records_affected DESC, event_id))::INTEGER AS size_rank,
    event_id, event_date, organization, records_affected,
    records_affected / sum(records_affected) OVER peers AS records_share
FROM ${dated_breaches(breach_events)}
WHERE records_affected > 0
WINDOW peers AS (PARTITION BY event_year, industry)
QUALIFY size_rank <= 10
