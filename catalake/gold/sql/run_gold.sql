SELECT job, table_name, 'success' AS status, row_count
FROM (
    SELECT 'repo_trends' AS job, 'top_repos' AS table_name, count(*) AS row_count FROM ${top_repos}
    UNION ALL SELECT 'repo_trends', 'language_stats', count(*) FROM ${language_stats}
    UNION ALL SELECT 'repo_trends', 'topic_trends', count(*) FROM ${topic_trends}
    UNION ALL SELECT 'repo_trends', 'org_leaderboard', count(*) FROM ${org_leaderboard}
    UNION ALL SELECT 'model_metrics', 'top_models', count(*) FROM ${top_models}
    UNION ALL SELECT 'model_metrics', 'author_leaderboard', count(*) FROM ${author_leaderboard}
    UNION ALL SELECT 'model_metrics', 'task_summary', count(*) FROM ${task_summary}
    UNION ALL SELECT 'research_trends', 'category_trends', count(*) FROM ${category_trends}
    UNION ALL SELECT 'research_trends', 'prolific_authors', count(*) FROM ${prolific_authors}
    UNION ALL SELECT 'research_trends', 'cross_disciplinary', count(*) FROM ${cross_disciplinary}
    UNION ALL SELECT 'executive_metrics', 'executive_kpis', count(*) FROM ${executive_kpis}
)
