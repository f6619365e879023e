-- The landed hits stand in for the record tables.
WITH repo_records AS ${landed_repos}, model_records AS ${landed_models}, paper_records AS ${landed_papers},
gated AS (
    SELECT source AS table_name, coalesce(record_count, 0) AS row_count
    FROM (SELECT unnest(['repos', 'models', 'papers']) AS source, max(batch_date) AS batch_date FROM search_hits)
    LEFT JOIN ${ingest_all_sources} USING (source, batch_date)
), later AS (
    SELECT 'silver' AS stage, source AS table_name, status, silver_count AS row_count FROM ${run_silver}
    UNION ALL SELECT 'gold', table_name, status, row_count FROM ${run_gold}
    UNION ALL SELECT 'serving', fact_table, status, rows_loaded FROM ${load_serving}
)
SELECT 'raw' AS stage, table_name, if(row_count >= 50, 'success', 'failed') AS status, row_count FROM gated
UNION ALL
SELECT stage, table_name, if(passed, status, 'skipped'), if(passed, row_count, NULL)
FROM (SELECT *, (SELECT min(row_count) >= 50 FROM gated) AS passed FROM later)
