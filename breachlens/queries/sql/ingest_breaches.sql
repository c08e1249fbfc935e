SELECT
    event_id, event_date, organization, industry, breach_type, records_affected, location,
    description, source_url,
    arg_min(ingested_at, step) OVER (PARTITION BY event_id) AS ingested_at
FROM ${breach_timeline}
QUALIFY step = max(step) OVER (PARTITION BY event_id)
