-- Each key's stored row, then its accepted entries, numbered in that order.
SELECT
    *,
    row_number() OVER (
        PARTITION BY cve_id, date_added ORDER BY fetched_at NULLS FIRST, feed_id, entry_no
    ) AS step
FROM (
    SELECT * FROM kev_entries
    UNION ALL BY NAME
    SELECT *, fetched_at AS ingested_at FROM ${feed_entries} WHERE accepted
)
