SELECT
    event_id, event_date, industry, breach_type, records_affected, location, ransomware_flag,
    mega_breach, source_url
FROM ${dated_breaches(breach_events)}
