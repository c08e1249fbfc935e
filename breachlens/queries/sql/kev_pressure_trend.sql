SELECT period_start, kev_added_count, avg_cvss_recent FROM ${kev_pressure} ORDER BY period_start
