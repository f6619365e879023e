SELECT try_cast(period AS DATE) AS batch_date, * EXCLUDE (period) FROM ${kpis_by_period} WHERE period <> 'all'
