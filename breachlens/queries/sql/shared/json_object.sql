-- The text if it is one well-formed JSON object, else NULL.
CASE WHEN json_valid($1) THEN if(json_type($1) = 'OBJECT', $1, NULL) END
