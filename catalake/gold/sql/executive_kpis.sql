SELECT (SELECT max(batch_date) FROM ${silver_repos}) AS batch_date, * EXCLUDE (period)
FROM ${kpis_by_period}
WHERE period = 'all'
