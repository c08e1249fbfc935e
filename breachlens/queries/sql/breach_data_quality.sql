SELECT
    coalesce(industry, 'unknown') AS industry,
    count(*) AS row_count,
    count(*) FILTER (event_date IS NULL) AS undated_count,
    count(*) FILTER (event_date > ${utc_day(ingested_at)}) AS future_dated_count,
    count(*) FILTER (breach_type IS NULL OR breach_type = 'unknown') AS untyped_count,
    count(*) FILTER (records_affected IS NULL) AS null_size_count,
    count(*) FILTER (records_affected = 0) AS zero_size_count,
    count(*) FILTER (records_affected < 0) AS negative_size_count,
    count(*) FILTER (coalesce(${slug(organization)}, '') = '') AS unnamed_count
FROM breach_events
GROUP BY 1
