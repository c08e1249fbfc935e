-- Every row of the loads, repeats included.
SELECT
    load_id, line_no, loaded_at,
    nullif(raw.event_id, '') AS event_id,
    ${lenient_date(raw.event_date)} AS event_date,
    nullif(organization, '') AS organization,
    nullif(industry, '') AS industry,
    nullif(breach_type, '') AS breach_type,
    coalesce(${lenient_count(raw.records_affected)}, 0) AS records_affected,
    nullif(location, '') AS location,
    nullif(description, '') AS description,
    nullif(source_url, '') AS source_url,
    coalesce(raw.event_date, '') <> '' AND ${lenient_date(raw.event_date)} IS NULL AS bad_date,
    coalesce(raw.records_affected, '') <> ''
        AND ${lenient_count(raw.records_affected)} IS NULL AS bad_count,
    coalesce(raw.event_id, '') = '' AS rejected
FROM breach_loads AS raw
