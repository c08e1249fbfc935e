SELECT
    industry,
    count(*) AS breach_count,
    count(*) / sum(count(*)) OVER () AS breach_share,
    count(*) FILTER (ransomware_flag) AS ransomware_count,
    ransomware_count / count(*) AS ransomware_share,
    count(*) FILTER (mega_breach) AS mega_count,
    try_cast(coalesce(sum(records_affected), 0) AS BIGINT) AS records_total,
    (rank() OVER (ORDER BY breach_count DESC))::INTEGER AS breach_rank,
    (rank() OVER (ORDER BY ransomware_count DESC))::INTEGER AS ransomware_rank
FROM ${stage_breaches}
GROUP BY industry
