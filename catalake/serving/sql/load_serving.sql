WITH facts (fact_table, table_name) AS (
    VALUES
        ('fact_repo_trends', 'top_repos'),
        ('fact_topic_trends', 'topic_trends'),
        ('fact_org_leaderboard', 'org_leaderboard'),
        ('fact_model_metrics', 'top_models'),
        ('fact_author_leaderboard', 'author_leaderboard'),
        ('fact_task_summary', 'task_summary'),
        ('fact_research_trends', 'category_trends'),
        ('fact_author_metrics', 'prolific_authors'),
        ('fact_cross_disciplinary', 'cross_disciplinary'),
        ('fact_executive_kpis', 'executive_kpis')
), verdicts AS (
    SELECT table_name, sum(violations) = 0 AS fits FROM ${serving_schema_check} GROUP BY table_name
)
SELECT
    fact_table, table_name AS gold_table,
    if(fits, 'success', 'failed') AS status,
    if(fits, row_count, 0) AS rows_loaded
FROM facts JOIN verdicts USING (table_name) JOIN ${run_gold} USING (table_name)
