SELECT
    file_id,
    header,
    coalesce(
        ${header_position('breach submission date')},
        ${header_position('submission date')},
        ${header_position('date')}
    ) AS date_at,
    coalesce(${header_position('name of covered entity')}, ${header_position('covered entity')})
        AS name_at,
    coalesce(${header_position('type of breach')}, ${header_position('breach type')}) AS type_at,
    coalesce(${header_position('individuals affected')}, ${header_position('affected')})
        AS affected_at,
    ${header_position('state')} AS state_at,
    ${header_position('location')} AS location_at,
    date_at + name_at + type_at + affected_at IS NOT NULL AS usable
FROM portal_files
LEFT JOIN (SELECT file_id, cells
    AS header FROM ${portal_records} WHERE record_no = 1) USING (file_id)
