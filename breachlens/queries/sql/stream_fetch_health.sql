SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start,
    count(*) AS response_count,
    count(*) FILTER (outcome = 'ok') AS ok_count,
    count(*) FILTER (outcome = 'skipped') AS skipped_count,
    count(*) FILTER (outcome = 'failed') AS failed_count,
    count(*) FILTER (status = 429) AS rate_limited_count,
    count(*) FILTER (attempt > 1) AS retry_count,
    failed_count / response_count AS failure_rate
FROM ${read_responses}
GROUP BY 1
