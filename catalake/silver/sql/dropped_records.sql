WITH fates AS (
    SELECT 'repos' AS source, raw.record_id, raw.batch_date, won.record_id AS kept_record_id
    FROM repo_records raw
    LEFT JOIN ${winning_repos} won
        ON raw.repo_id = won.repo_id AND raw.batch_date = won.batch_date AND raw.full_name IS NOT NULL
    UNION ALL
    SELECT 'models', raw.record_id, raw.batch_date, won.record_id
    FROM model_records raw
    LEFT JOIN ${winning_models} won ON raw.model_id = won.model_id AND raw.batch_date = won.batch_date
    UNION ALL
    SELECT 'papers', raw.record_id, raw.batch_date, won.record_id
    FROM paper_records raw
    LEFT JOIN ${winning_papers} won ON raw.paper_id = won.paper_id AND raw.title IS NOT NULL
)
SELECT
    source, record_id, batch_date,
    CASE
        WHEN kept_record_id IS NULL THEN 'missing_key'
        WHEN kept_record_id <> record_id THEN 'superseded'
        ELSE 'repeated'
    END AS reason,
    count(*) - (kept_record_id IS NOT DISTINCT FROM record_id)::INT AS dropped_rows,
    kept_record_id
FROM fates
GROUP BY source, record_id, batch_date, kept_record_id
HAVING dropped_rows > 0
