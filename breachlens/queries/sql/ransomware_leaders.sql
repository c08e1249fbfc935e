WITH mart AS ${industry_time_metrics}
SELECT
    (row_number() OVER (ORDER BY ransomware_share DESC, industry))::INTEGER AS share_rank,
    industry, breach_count, ransomware_count, ransomware_share
FROM mart
WHERE period_start = (SELECT max(period_start) FROM mart)
QUALIFY share_rank <= 10
