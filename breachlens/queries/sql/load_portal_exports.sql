SELECT
    event_id, new.event_date, NULL::VARCHAR AS organization, new.industry, new.breach_type,
    new.records_affected, new.location, NULL::VARCHAR AS description, new.source_url,
    coalesce(old.ingested_at, min(landed_at) OVER (PARTITION BY event_id)) AS ingested_at,
    file_id,
    old.ingested_at IS NOT NULL AS was_stored
FROM ${convert_disclosures} AS new
JOIN portal_files USING (file_id)
LEFT JOIN breach_events AS old USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, file_id DESC) = 1
