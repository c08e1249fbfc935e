WITH pressure AS ${monthly_pressure(kev_entries, cve_enriched, '2024-03-01')}
SELECT * FROM ${training_rows(breach_events, pressure)}
