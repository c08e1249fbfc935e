-- The cells of every record of every export. Record 1 is the header.
WITH files AS (
    SELECT
        file_id,
        [
            regexp_replace(line, '\r$', '')
            FOR line IN regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\n])+')
            IF line <> chr(13)
        ] AS lines
    FROM portal_files
)
SELECT
    file_id,
    record_no,
    [
        if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS cells
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no FROM files)
