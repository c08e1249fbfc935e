WITH disclosures AS (
    SELECT
        file_id, record_no,
        cells[name_at] AS name, cells[date_at] AS day, cells[type_at] AS kind,
        cells[affected_at] AS affected,
        CASE
            WHEN state_at IS NOT NULL THEN cells[state_at]
            WHEN location_at IS NOT NULL THEN cells[location_at]
            ELSE 'unknown'
        END AS place
    FROM ${portal_records} JOIN ${portal_roles} USING (file_id)
    WHERE usable AND record_no > 1
)
SELECT * EXCLUDE (record_no) FROM ${converted_records(disclosures)}
