-- The headline figures of every day, and those of all days together, for which `period` is 'all'.
WITH repos AS (
    SELECT *, unnest(['all', batch_date::VARCHAR]) AS period FROM ${silver_repos}
), models AS (
    SELECT *, unnest(['all', batch_date::VARCHAR]) AS period FROM ${silver_models}
), papers AS (
    SELECT *, unnest(['all', batch_date::VARCHAR]) AS period FROM ${silver_papers}
), periods AS (
    SELECT 'all' AS period UNION SELECT period FROM repos UNION SELECT period FROM models
    UNION SELECT period FROM papers
)
SELECT * EXCLUDE (top_repo_name, top_model_id),
    top_repo_name, max_repo_stars AS top_repo_stars, top_model_id, max_model_downloads AS top_model_downloads_val,
    (
        SELECT primary_category FROM papers WHERE is_high_quality AND period = periods.period
        GROUP BY primary_category ORDER BY count(*) DESC, primary_category NULLS LAST LIMIT 1
    ) AS top_research_category
FROM periods,
LATERAL (
    SELECT
        count(*) AS total_repos, sum(stars)::BIGINT AS total_stars, sum(forks)::BIGINT AS total_forks,
        max(stars) AS max_repo_stars, count(DISTINCT language) AS unique_languages,
        count(DISTINCT owner_login) AS unique_owners,
        first(full_name ORDER BY stars DESC, full_name) AS top_repo_name
    FROM repos WHERE is_high_quality AND period = periods.period
),
LATERAL (
    SELECT
        count(*) AS total_models, sum(downloads)::BIGINT AS total_downloads, sum(likes)::BIGINT AS total_likes,
        max(downloads) AS max_model_downloads, count(DISTINCT author) AS unique_authors,
        count(DISTINCT pipeline_tag) AS unique_pipeline_types,
        first(model_id ORDER BY downloads DESC, model_id) AS top_model_id
    FROM models WHERE is_high_quality AND period = periods.period
),
LATERAL (
    SELECT
        count(*) AS total_papers, avg(author_count) AS avg_authors_per_paper,
        count(DISTINCT primary_category) AS unique_categories,
        sum(is_cross_disciplinary::INT)::BIGINT AS cross_disciplinary_papers
    FROM papers WHERE is_high_quality AND period = periods.period
)
