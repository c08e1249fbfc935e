-- Every entry of every readable feed, rejected ones included.
WITH documents AS (
    SELECT *, json_extract(${json_object(body)}, '$.vulnerabilities[*]') AS entries FROM kev_feeds
), entries AS (
    SELECT *, entry ->> 'dateAdded' AS added, entry ->> 'dueDate' AS due
    FROM (
        SELECT
            feed_id, fetched_at, source_url,
            unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM documents
    )
)
SELECT
    feed_id, fetched_at, entry_no,
    nullif(entry ->> 'cveID', '') AS cve_id,
    entry ->> 'vendorProject' AS vendor_project,
    entry ->> 'product' AS product,
    entry ->> 'vulnerabilityName' AS vulnerability_name,
    ${lenient_date(added)} AS date_added,
    entry ->> 'shortDescription' AS short_description,
    entry ->> 'requiredAction' AS required_action,
    ${lenient_date(due)} AS due_date,
    entry ->> 'knownRansomwareCampaignUse' AS known_ransomware_campaign_use,
    entry ->> 'notes' AS notes,
    source_url,
    cve_id IS NOT NULL AND date_added IS NOT NULL AS accepted
FROM entries
