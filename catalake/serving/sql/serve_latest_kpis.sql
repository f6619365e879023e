SELECT * FROM ${daily_kpis} QUALIFY batch_date = max(batch_date) OVER ()
