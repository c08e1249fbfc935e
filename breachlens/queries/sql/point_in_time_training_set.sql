WITH listed AS (SELECT min(date_added) AS day FROM kev_entries GROUP BY cve_id)
SELECT
    event_id, event_date, industry, breach_type, ransomware_flag,
    (SELECT count(*) FROM listed WHERE day BETWEEN event_date - 30 AND event_date - 1)
        AS kev_prior_30d,
    (SELECT count(*) FROM listed WHERE day BETWEEN event_date - 90 AND event_date - 1)
        AS kev_prior_90d,
    (
        SELECT sum(cvss_base_score * 10)::DOUBLE / (count(cvss_base_score) * 10)
        FROM cve_enriched
        WHERE ${utc_day(published_date)} BETWEEN event_date - 30 AND event_date - 1
    ) AS avg_cvss_prior_30d,
    mega_breach AS target_high_impact
FROM ${stage_breaches}
