WITH train AS (SELECT * FROM ${split_examples} WHERE split_name = 'train'), texts AS (
    SELECT
        unnest(['industry', 'breach_type', 'ransomware_flag']) AS feature,
        unnest([industry, breach_type, ransomware_flag::VARCHAR]) AS text
    FROM train
), numbers AS (
    SELECT
        unnest(['kev_added_30d', 'kev_added_90d', 'avg_cvss_recent']) AS feature,
        unnest([kev_added_30d, kev_added_90d, avg_cvss_recent]) AS number
    FROM train
), learned AS (
    SELECT feature, text AS fill_text, NULL::DOUBLE AS middle, 0 AS gaps
    FROM texts
    GROUP BY feature, text
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, text) = 1
    UNION ALL
    SELECT feature, NULL, median(number), count(*) - count(number) FROM numbers GROUP BY feature
)
SELECT feature, fill_text, coalesce(middle, fallback) AS fill_number, coalesce(gaps, 0) AS null_rows
FROM (
    VALUES ('industry', NULL), ('breach_type', NULL), ('ransomware_flag', NULL),
        ('kev_added_30d', 0), ('kev_added_90d', 0), ('avg_cvss_recent', 0)
) AS features(feature, fallback)
LEFT JOIN learned USING (feature)
