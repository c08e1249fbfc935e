WITH disclosures AS (
    SELECT
        0 AS file_id, row_no AS record_no, name_of_covered_entity AS name,
        breach_submission_date AS day, type_of_breach AS kind, individuals_affected AS affected,
        state_code AS place
    FROM portal_archive
)
SELECT * EXCLUDE (file_id) RENAME (record_no AS row_no) FROM ${converted_records(disclosures)}
