WITH newcomers AS (
    SELECT cve_id, min(fetched_at) AS first_seen_at
    FROM ${feed_entries} ANTI JOIN kev_entries USING (cve_id)
    WHERE accepted
    GROUP BY cve_id
)
SELECT
    newcomers.cve_id,
    first_seen_at,
    min(fetched_at) AS enriched_at,
    (epoch_us(enriched_at) - epoch_us(first_seen_at)) // 1000000 AS delay_seconds
FROM newcomers
LEFT JOIN ${read_responses} AS response
    ON response.cve_id = newcomers.cve_id
    AND outcome = 'ok'
    AND fetched_at >= first_seen_at
    AND fetched_at < first_seen_at + INTERVAL 168 HOURS
GROUP BY 1, 2
