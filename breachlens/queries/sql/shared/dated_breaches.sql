SELECT
    * REPLACE (
        coalesce(industry, 'unknown') AS industry,
        coalesce(breach_type, 'unknown') AS breach_type
    ),
    date_trunc('month', event_date)::DATE AS period_start,
    year(event_date)::INTEGER AS event_year,
    nullif(${slug(organization)}, '') AS organization_key,
    coalesce(contains(lower(breach_type), 'ransom'), false) AS ransomware_flag,
    coalesce(records_affected >= 1000000, false) AS mega_breach
FROM $1
WHERE event_date IS NOT NULL
