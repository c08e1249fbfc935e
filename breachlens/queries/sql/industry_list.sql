SELECT DISTINCT industry FROM ${industry_time_metrics} ORDER BY industry
