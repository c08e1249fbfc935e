WITH staged AS ${stage_breaches}, facts AS (
    SELECT
        unnest(['industry', 'breach_type', 'location', 'ransomware_flag']) AS factor,
        unnest([industry, breach_type, coalesce(location, 'unknown'), ransomware_flag::VARCHAR])
            AS factor_value,
        mega_breach
    FROM staged
)
SELECT
    factor,
    factor_value,
    count(*) AS breach_count,
    count(*) FILTER (mega_breach) AS mega_count,
    mega_count / breach_count AS mega_rate,
    mega_rate / (SELECT nullif(count(*) FILTER (mega_breach), 0) / count(*) FROM staged) AS lift
FROM facts
GROUP BY factor, factor_value
