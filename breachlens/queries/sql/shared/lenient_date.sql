-- The day in a text cell, or NULL.
CASE
    WHEN regexp_matches($1, '^ *(0000-|\d+/\d+/0000)') THEN NULL
    WHEN regexp_matches($1, '^ *\d{4}-\d{2}-\d{2}([ T]|$)')
        THEN try_strptime(regexp_extract($1, '[\d-]+'), '%Y-%m-%d')::DATE
    WHEN regexp_matches($1, '^ *\d{1,2}/\d{1,2}/\d{4}([ T]|$)')
        THEN try_strptime(regexp_extract($1, '[\d/]+'), '%m/%d/%Y')::DATE
END
