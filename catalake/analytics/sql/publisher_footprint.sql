WITH coders AS (
    SELECT owner_login AS account, count(*) AS repos, sum(stars)::BIGINT AS stars FROM ${current_repos} GROUP BY 1
), modellers AS (
    SELECT author AS account, count(*) AS models, sum(downloads)::BIGINT AS downloads FROM ${current_models} GROUP BY 1
)
SELECT
    account,
    coalesce(repos, 0) AS repo_count, coalesce(stars, 0) AS total_stars,
    coalesce(models, 0) AS model_count, coalesce(downloads, 0) AS total_downloads,
    CASE WHEN models IS NULL THEN 'repos_only' WHEN repos IS NULL THEN 'models_only' ELSE 'both' END AS presence
FROM coders FULL JOIN modellers USING (account)
WHERE account <> 'unknown'
