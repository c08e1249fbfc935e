SELECT
    *,
    (sum(breach_count) OVER (PARTITION BY period_start ORDER BY months_late))::BIGINT
        AS known_count,
    known_count / sum(breach_count) OVER (PARTITION BY period_start) AS known_share
FROM (
    SELECT
        period_start,
        greatest(date_diff('month', period_start, ${utc_day(ingested_at)}), 0)::INTEGER
            AS months_late,
        count(*) AS breach_count
    FROM ${dated_breaches(breach_events)}
    GROUP BY 1, 2
)
