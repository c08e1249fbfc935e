-- The number in a text cell cut toward zero, or NULL.
CASE
    WHEN regexp_full_match($1, ' *[+-]?\d+(\.\d*)? *')
        THEN try_cast(regexp_extract($1, '[+-]?\d+') AS BIGINT)
    WHEN regexp_full_match($1, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trunc(try_cast($1 AS DOUBLE)) AS BIGINT)
END
