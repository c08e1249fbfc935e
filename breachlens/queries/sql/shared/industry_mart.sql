SELECT * REPLACE (((median_records + sign(median_records)) // 2)::BIGINT AS median_records)
FROM (
    SELECT
        period_start,
        industry,
        count(*) AS breach_count,
        count(*) FILTER (ransomware_flag) AS ransomware_count,
        count(*) FILTER (ransomware_flag) / count(*) AS ransomware_share,
        -- The sum of the middle two, halved above. median() would lose digits beyond 53 bits.
        quantile_disc(size, 0.5) - quantile_disc(-size, 0.5) AS median_records,
        count(*) FILTER (mega_breach) / count(*) AS mega_breach_rate
    FROM (SELECT *, records_affected::HUGEINT AS size FROM ${dated_breaches($1)})
    GROUP BY period_start, industry
)
