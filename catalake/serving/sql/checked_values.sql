-- Each rule of the star schema with each value that it applies to; `content` is null if there is none.
WITH served AS (
    SELECT 'top_repos' AS table_name, to_json(t) AS content FROM ${top_repos} t
    UNION ALL SELECT 'dim_repositories', to_json(t) FROM ${dim_repositories} t
    UNION ALL SELECT 'topic_trends', to_json(t) FROM ${topic_trends} t
    UNION ALL SELECT 'org_leaderboard', to_json(t) FROM ${org_leaderboard} t
    UNION ALL SELECT 'top_models', to_json(t) FROM ${top_models} t
    UNION ALL SELECT 'dim_models', to_json(t) FROM ${dim_models} t
    UNION ALL SELECT 'author_leaderboard', to_json(t) FROM ${author_leaderboard} t
    UNION ALL SELECT 'task_summary', to_json(t) FROM ${task_summary} t
    UNION ALL SELECT 'category_trends', to_json(t) FROM ${category_trends} t
    UNION ALL SELECT 'prolific_authors', to_json(t) FROM ${prolific_authors} t
    UNION ALL SELECT 'cross_disciplinary', to_json(t) FROM ${cross_disciplinary} t
    UNION ALL SELECT 'executive_kpis', to_json(t) FROM ${executive_kpis} t
), limits (table_names, column_name, width, rules) AS (
    VALUES
        (['top_repos', 'dim_repositories'], 'full_name', 255, ['width', 'required']),
        (['top_repos', 'dim_repositories'], 'owner', 100, ['width']),
        (['top_repos', 'dim_repositories'], 'language', 50, ['width']),
        (['top_repos', 'dim_repositories'], 'license', 50, ['width']),
        (['top_repos'], 'batch_date', NULL, ['required']),
        (['topic_trends'], 'topic', 100, ['width', 'required']),
        (['org_leaderboard'], 'organization', 100, ['width', 'required']),
        (['top_models', 'dim_models'], 'model_id', 255, ['width', 'required']),
        (['top_models', 'dim_models'], 'author', 100, ['width']),
        (['top_models', 'dim_models'], 'pipeline_tag', 100, ['width']),
        (['top_models', 'dim_models'], 'library_name', 100, ['width']),
        (['dim_models'], 'model_name', 255, ['width']),
        (['author_leaderboard'], 'author', 100, ['width', 'required']),
        (['task_summary'], 'pipeline_tag', 100, ['width', 'required']),
        (['category_trends'], 'primary_category', 20, ['width', 'required']),
        (['category_trends'], 'category_label', 100, ['width']),
        (['prolific_authors'], 'author', 255, ['width', 'required']),
        (['cross_disciplinary'], 'category_combo', 255, ['width', 'required']),
        (['executive_kpis'], 'top_repo_name', 255, ['width']),
        (['executive_kpis'], 'top_model_id', 255, ['width']),
        (['executive_kpis'], 'top_research_category', 20, ['width']),
        (['executive_kpis'], 'batch_date', NULL, ['required', 'unique'])
)
SELECT table_name, column_name, width, unnest(rules) AS rule, content, content ->> column_name AS value
FROM (SELECT *, unnest(table_names) AS table_name FROM limits) LEFT JOIN served USING (table_name)
