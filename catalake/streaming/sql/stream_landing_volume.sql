WITH arrivals AS (
    SELECT 'repos' AS source, record_id, batch_date, ingested_at FROM repo_records
    UNION SELECT 'models', record_id, batch_date, ingested_at FROM model_records
    UNION SELECT 'papers', record_id, batch_date, ingested_at FROM paper_records
)
SELECT
    source,
    date_trunc('hour', landed) AS window_start,
    count(*) AS record_count,
    count(*) FILTER (landed::DATE > batch_date) AS late_records,
    max(landed::DATE - batch_date)::INT AS max_delay_days,
    max(batch_date) AS newest_batch
FROM (SELECT *, make_timestamp(epoch_us(ingested_at)) AS landed FROM arrivals)
GROUP BY ALL
