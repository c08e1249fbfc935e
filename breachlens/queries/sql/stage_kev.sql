SELECT
    * EXCLUDE (short_description, required_action, ingested_at)
    REPLACE (
        coalesce(lower(known_ransomware_campaign_use) IN ('yes', 'true', '1'), false)
            AS known_ransomware_campaign_use
    )
FROM kev_entries
QUALIFY date_added = max(date_added) OVER (PARTITION BY cve_id)
