WITH loads AS ${typed_loads}, entries AS ${feed_entries}
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'breach_loads', 'null_event_id', count(*) FROM loads WHERE event_id IS NULL
    UNION ALL
    SELECT 'breach_loads', 'null_event_date', count(*) FROM loads WHERE event_date IS NULL
    UNION ALL
    SELECT 'breach_loads', 'duplicate_key', count(*)
    FROM (SELECT 1 FROM loads GROUP BY event_id HAVING count(event_id) > 1)
    UNION ALL
    SELECT 'kev_feeds', 'null_cve_id', count(*) FROM entries WHERE cve_id IS NULL
    UNION ALL
    SELECT 'kev_feeds', 'null_date_added', count(*) FROM entries WHERE date_added IS NULL
    UNION ALL
    SELECT 'kev_feeds', 'duplicate_key', count(*)
    FROM (SELECT 1 FROM entries WHERE accepted GROUP BY cve_id, date_added HAVING count(*) > 1)
    UNION ALL
    SELECT 'breach_events', 'null_event_date', count(*) FROM breach_events WHERE event_date IS NULL
    UNION ALL
    SELECT 'kev_entries', 'duplicate_key', count(*)
    FROM (SELECT 1 FROM kev_entries GROUP BY cve_id HAVING count(*) > 1)
) AS rules(source_table, rule_name, violations)
