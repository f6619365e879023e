WITH expected AS (
    SELECT
        collector_id,
        unnest((SELECT generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY) FROM landed_files))::DATE
            AS batch_date
    FROM (SELECT DISTINCT collector_id FROM landed_files)
)
SELECT
    collector_id, batch_date,
    coalesce(min(verdict) FILTER (source = 'repos'), 'missing') AS repos_status,
    coalesce(min(verdict) FILTER (source = 'models'), 'missing') AS models_status,
    coalesce(min(verdict) FILTER (source = 'papers'), 'missing') AS papers_status,
    repos_status = 'ok' AND models_status = 'ok' AND papers_status = 'ok' AS all_passed
FROM expected LEFT JOIN ${validate_landed_files} USING (collector_id, batch_date)
GROUP BY collector_id, batch_date
