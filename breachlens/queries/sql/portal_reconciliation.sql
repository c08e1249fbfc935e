WITH disclosures AS (
    SELECT row_no, event_date, records_affected, ${slug(name_of_covered_entity)} AS organization_key
    FROM ${convert_portal_archive} JOIN portal_archive USING (row_no)
)
SELECT
    row_no,
    disclosure.event_date,
    report.event_id AS matched_event_id,
    (disclosure.event_date - report.event_date)::INTEGER AS gap_days,
    if(
        report.event_id IS NULL, NULL,
        disclosure.records_affected IS NOT DISTINCT FROM report.records_affected
    ) AS same_size
FROM disclosures AS disclosure
LEFT JOIN ${dated_breaches(breach_events)} AS report
    ON disclosure.organization_key = report.organization_key
    AND abs(disclosure.event_date - report.event_date) <= 30
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY abs(gap_days), report.event_date, report.event_id
) = 1
