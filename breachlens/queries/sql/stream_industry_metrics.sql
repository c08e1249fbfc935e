WITH merged AS ${ingest_breaches}
SELECT * FROM ${industry_mart(merged)}
