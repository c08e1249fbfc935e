SELECT * EXCLUDE (kev_added_90d) FROM ${monthly_pressure(kev_entries, cve_enriched, '2024-03-01')}
