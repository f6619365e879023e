SELECT
    source, 'success' AS status, raw_count, silver_count,
    raw_count - silver_count AS dropped,
    coalesce((2000 * silver_count + raw_count) // nullif(2 * raw_count, 0), 0) / 10 AS pct_kept,
    round(100 - pct_kept, 1) AS pct_dropped
FROM (
    SELECT 'repos' AS source, (SELECT count(*) FROM repo_records) AS raw_count, count(*) AS silver_count
    FROM ${silver_repos}
    UNION ALL SELECT 'models', (SELECT count(*) FROM model_records), count(*) FROM ${silver_models}
    UNION ALL SELECT 'papers', (SELECT count(*) FROM paper_records), count(*) FROM ${silver_papers}
)
