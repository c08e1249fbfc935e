SELECT (row_number() OVER (ORDER BY cve_id))::INTEGER AS list_position, cve_id
FROM (SELECT DISTINCT cve_id FROM kev_entries)
QUALIFY list_position <= 2000
