-- The argument has file_id, record_no and the text of name, day, kind, affected and place.
SELECT
    file_id,
    record_no,
    base_id || if(count(*) OVER twins > 1, '-dup' || row_number() OVER (twins ORDER BY record_no), '')
        AS event_id,
    event_date,
    'healthcare' AS industry,
    nullif(kind, '') AS breach_type,
    coalesce(${lenient_count(affected)}, 0) AS records_affected,
    nullif(place, '') AS location,
    'https://portal.example/breaches' AS source_url
FROM (
    SELECT *, if(name <> '', ${slug(name)}, 'nan') || strftime(event_date, '-%Y%m%d') AS base_id
    FROM (SELECT *, ${lenient_date(day)} AS event_date FROM $1)
    WHERE event_date IS NOT NULL
)
WINDOW twins AS (PARTITION BY file_id, base_id)
