SELECT * FROM ${industry_mart(breach_events)}
