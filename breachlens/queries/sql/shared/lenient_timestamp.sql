-- The instant in an ISO 8601 text, in UTC unless it names an offset, or NULL.
CASE
    WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast($1 || 'Z' AS TIMESTAMPTZ)
    WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN try_cast($1 AS TIMESTAMPTZ)
END
