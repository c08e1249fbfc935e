SELECT * FROM ${ingest_breaches}
