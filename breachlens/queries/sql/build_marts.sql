SELECT
    'staging.kev_cves' AS table_name, count(*) AS row_count,
    min(date_added) AS first_date, max(date_added) AS last_date
FROM ${stage_kev}
UNION ALL
SELECT 'staging.breach_events', count(*), min(event_date), max(event_date) FROM ${stage_breaches}
UNION ALL
SELECT 'mart.industry_time_metrics', count(*), min(period_start), max(period_start)
FROM ${industry_time_metrics}
UNION ALL
SELECT 'mart.kev_pressure', count(*), min(period_start), max(period_start) FROM ${kev_pressure}
UNION ALL
SELECT 'mart.model_training_set', count(*), min(event_date), max(event_date)
FROM ${model_training_set}
