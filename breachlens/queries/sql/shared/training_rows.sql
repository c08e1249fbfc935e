-- Arguments: the raw breaches and the monthly pressure.
SELECT
    event_id, event_date, industry, breach_type, ransomware_flag,
    coalesce(kev_added_30d, 0) AS kev_added_30d,
    coalesce(kev_added_90d, 0) AS kev_added_90d,
    avg_cvss_recent,
    mega_breach AS target_high_impact
FROM ${dated_breaches($1)} LEFT JOIN $2 USING (period_start)
