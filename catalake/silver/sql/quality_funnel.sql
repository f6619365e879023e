WITH raw AS (
    SELECT 'repos' AS source, record_id, batch_date, ingested_at,
        repo_id IS NOT NULL AND full_name IS NOT NULL AS usable
    FROM repo_records
    UNION ALL
    SELECT 'models', record_id, batch_date, ingested_at, model_id IS NOT NULL FROM model_records
    UNION ALL
    SELECT 'papers', record_id, batch_date, ingested_at, paper_id IS NOT NULL AND title IS NOT NULL FROM paper_records
), kept AS (
    SELECT 'repos' AS source, record_id, is_high_quality FROM ${winning_repos}
    UNION ALL SELECT 'models', record_id, is_high_quality FROM ${winning_models}
    UNION ALL SELECT 'papers', record_id, is_high_quality FROM ${winning_papers}
)
SELECT
    source, batch_date,
    count(*) AS raw_records,
    count(*) FILTER (usable) AS usable_records,
    count(DISTINCT kept.record_id) AS kept_records,
    count(DISTINCT kept.record_id) FILTER (is_high_quality) AS high_quality_records,
    count(DISTINCT kept.record_id) FILTER (make_timestamp(epoch_us(ingested_at))::DATE > batch_date) AS kept_late
FROM raw LEFT JOIN kept USING (source, record_id)
GROUP BY source, batch_date
