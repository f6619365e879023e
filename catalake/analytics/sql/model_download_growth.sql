SELECT
    model_id, batch_date, downloads,
    lag(batch_date) OVER history AS prev_date,
    lag(downloads) OVER history AS prev_downloads,
    (downloads - prev_downloads) / prev_downloads AS growth_rate
FROM ${silver_models}
WHERE is_high_quality
WINDOW history AS (PARTITION BY model_id ORDER BY batch_date)
