SELECT *, min(fetched_at) OVER (PARTITION BY cve_id) AS first_ok_at
FROM ${read_responses}
WHERE outcome = 'ok'
QUALIFY age = min(age) OVER (PARTITION BY cve_id)
