WITH counted AS (
    SELECT 'repos' AS source, count(*) AS total_rows,
        count(COLUMNS(* EXCLUDE (record_id, ingested_at, pushed_at, html_url)))
    FROM repo_records
    UNION ALL BY NAME
    SELECT 'models' AS source, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (record_id, ingested_at)))
    FROM model_records
    UNION ALL BY NAME
    SELECT 'papers' AS source, count(*) AS total_rows,
        count(COLUMNS(* EXCLUDE (record_id, ingested_at, pdf_url, comment)))
    FROM paper_records
)
SELECT
    source, column_name, total_rows,
    total_rows - filled AS null_count,
    (20000 * null_count + total_rows) // nullif(2 * total_rows, 0) / 100 AS null_pct
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (source, total_rows)) INTO NAME column_name VALUE filled)
