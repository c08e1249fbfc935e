WITH merged_breaches AS (
    SELECT DISTINCT ON (event_id) *
    FROM (
        SELECT *, 1 AS precedence FROM breach_events
        UNION ALL BY NAME
        SELECT *, 2 AS precedence FROM ${load_portal_exports}
        UNION ALL BY NAME
        SELECT *, 3 AS precedence FROM ${typed_loads} WHERE NOT rejected
    )
    ORDER BY precedence DESC, load_id DESC, line_no DESC
), merged_catalog AS ${ingest_kev},
merged_scores AS (
    SELECT DISTINCT ON (cve_id) *
    FROM (
        SELECT *, 1 AS precedence FROM cve_enriched
        UNION ALL BY NAME
        SELECT *, 2 AS precedence
        FROM ${last_good_responses} SEMI JOIN merged_catalog USING (cve_id)
    )
    ORDER BY precedence DESC
), pressure AS ${monthly_pressure(merged_catalog, merged_scores, '2024-06-01')}
SELECT * FROM ${training_rows(merged_breaches, pressure)}
