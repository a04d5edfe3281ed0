SELECT * FROM stats_by_month
