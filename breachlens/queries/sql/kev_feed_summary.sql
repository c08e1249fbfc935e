WITH entries AS (
    SELECT
        feed_id,
        count(*) AS total,
        count(*) FILTER (NOT accepted) AS refused,
        count(DISTINCT (cve_id, date_added)) FILTER (accepted) AS distinct_keys
    FROM ${feed_entries}
    GROUP BY feed_id
), additions AS (
    SELECT feed_id, count(*) AS added FROM ${catalog_timeline} WHERE step = 1 GROUP BY feed_id
)
SELECT
    feed_id,
    CASE
        WHEN ${json_object(body)} IS NULL THEN 'unreadable'
        WHEN total > 0 THEN 'loaded'
        ELSE 'empty'
    END AS outcome,
    coalesce(total, 0) AS entry_count,
    coalesce(refused, 0) AS rejected,
    coalesce(distinct_keys, 0) AS key_count,
    coalesce(added, 0) AS new_keys
FROM kev_feeds LEFT JOIN entries USING (feed_id) LEFT JOIN additions USING (feed_id)
