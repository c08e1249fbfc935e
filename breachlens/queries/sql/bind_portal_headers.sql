SELECT
    file_id,
    header[date_at] AS date_header,
    header[name_at] AS name_header,
    header[type_at] AS breach_type_header,
    header[affected_at] AS affected_header,
    header[state_at] AS state_header,
    header[location_at] AS location_header,
    concat_ws(
        ',',
        if(date_at IS NULL, 'date', NULL),
        if(name_at IS NULL, 'name', NULL),
        if(type_at IS NULL, 'breach_type', NULL),
        if(affected_at IS NULL, 'affected', NULL)
    ) AS missing_roles,
    usable
FROM ${portal_roles}
