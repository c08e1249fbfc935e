SELECT
    period_start,
    industry,
    CASE
        WHEN old.breach_count IS NULL THEN 'inserted'
        WHEN new.breach_count IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change_kind,
    coalesce(old.breach_count, 0) AS old_breach_count,
    new.breach_count, new.ransomware_count, new.ransomware_share, new.median_records,
    new.mega_breach_rate
FROM ${industry_time_metrics} AS old
FULL JOIN ${stream_industry_metrics} AS new USING (period_start, industry)
WHERE old.breach_count IS DISTINCT FROM new.breach_count
    OR old.ransomware_count <> new.ransomware_count
    OR old.median_records IS DISTINCT FROM new.median_records
    OR old.mega_breach_rate <> new.mega_breach_rate
