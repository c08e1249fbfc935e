WITH pressure AS ${kev_pressure}, signals AS (
    SELECT
        period_start,
        unnest(['kev_added_count', 'kev_added_30d', 'avg_cvss_recent']) AS signal_name,
        unnest([kev_added_count, kev_added_30d, avg_cvss_recent]) AS x
    FROM pressure
), outcomes AS (
    SELECT
        period_start,
        unnest(['breach_count', 'ransomware_share', 'mega_breach_rate']) AS outcome_name,
        unnest([count(event_id), avg(ransomware_flag::INTEGER), avg(mega_breach::INTEGER)]) AS y
    FROM pressure LEFT JOIN ${dated_breaches(breach_events)} USING (period_start)
    GROUP BY period_start
)
SELECT
    signal_name,
    outcome_name,
    date_diff('month', signals.period_start, outcomes.period_start)::INTEGER AS lag_months,
    count(x + y)::INTEGER AS pair_count,
    if(pair_count >= 3 AND isfinite(corr(x, y)), corr(x, y), NULL) AS correlation
FROM signals, outcomes
WHERE lag_months BETWEEN 0 AND 3
GROUP BY 1, 2, 3
