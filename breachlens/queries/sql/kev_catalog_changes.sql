WITH last_entries AS (
    SELECT * FROM ${catalog_timeline}
    QUALIFY step = max(step) OVER (PARTITION BY cve_id, date_added, feed_id)
)
SELECT
    feed_id, cve_id, date_added,
    if(lag(step) OVER history IS NULL, 'added', 'changed') AS change_kind,
    lag(due_date) OVER history AS old_due_date,
    due_date AS new_due_date,
    lag(known_ransomware_campaign_use) OVER history AS old_ransomware_use,
    known_ransomware_campaign_use AS new_ransomware_use
FROM last_entries
WINDOW history AS (PARTITION BY cve_id, date_added ORDER BY step)
QUALIFY feed_id IS NOT NULL AND (
    change_kind = 'added'
    OR old_due_date IS DISTINCT FROM new_due_date
    OR old_ransomware_use IS DISTINCT FROM new_ransomware_use
)
