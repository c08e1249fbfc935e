SELECT
    cve_id, vendor_project, product, vulnerability_name, date_added, short_description,
    required_action, due_date, known_ransomware_campaign_use, notes, source_url,
    arg_min(ingested_at, step) OVER (PARTITION BY cve_id, date_added) AS ingested_at
FROM ${catalog_timeline}
QUALIFY step = max(step) OVER (PARTITION BY cve_id, date_added)
