WITH repo_records AS (
    SELECT * FROM repo_records WHERE batch_date = (SELECT max(batch_date) FROM ${silver_repos})
)
SELECT
    repo_id, batch_date, full_name, stars, forks, engagement_score,
    engagement_rank::INT AS engagement_rank, engagement_percentile
FROM ${ranked_repos}
ORDER BY engagement_score DESC, full_name, repo_id
LIMIT 100
