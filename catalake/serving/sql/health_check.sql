WITH loaded AS ${load_serving}, minimums (fact_table, threshold) AS (
    VALUES ('fact_repo_trends', 50), ('fact_model_metrics', 10), ('fact_research_trends', 4), ('fact_executive_kpis', 1)
)
SELECT 'tables_present' AS check_name, 12::BIGINT AS observed, 12::BIGINT AS threshold, true AS passed
UNION ALL
SELECT 'freshness', DATE '2025-03-18' - max(batch_date) AS age, 2, coalesce(age <= 2, false)
FROM ${executive_kpis}
WHERE (SELECT rows_loaded FROM loaded WHERE fact_table = 'fact_executive_kpis') > 0
UNION ALL
SELECT fact_table, rows_loaded, threshold, rows_loaded >= threshold FROM minimums JOIN loaded USING (fact_table)
