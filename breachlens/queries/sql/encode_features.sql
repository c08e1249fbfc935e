WITH examples AS ${split_examples}, learned AS (
    SELECT
        list(DISTINCT industry ORDER BY industry) AS industries,
        list(DISTINCT breach_type ORDER BY breach_type) AS types,
        list(DISTINCT ransomware_flag ORDER BY ransomware_flag) AS flags,
        coalesce(median(avg_cvss_recent), 0) AS usual_cvss
    FROM examples
    WHERE split_name = 'train'
)
SELECT
    event_id, split_name, label,
    (len(industries) + len(types) + len(flags) + 3)::INTEGER AS vector_size,
    (list_position(industries, industry) - 1)::INTEGER AS industry_slot,
    (len(industries) + list_position(types, breach_type) - 1)::INTEGER AS breach_type_slot,
    (len(industries) + len(types) + list_position(flags, ransomware_flag) - 1)::INTEGER
        AS ransomware_slot,
    kev_added_30d::DOUBLE AS kev_added_30d,
    kev_added_90d::DOUBLE AS kev_added_90d,
    coalesce(avg_cvss_recent, usual_cvss) AS avg_cvss_recent
FROM examples, learned
