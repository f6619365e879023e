SELECT
    full_name, owner_login AS owner, language, stars, forks, engagement_score, topics_count, license, batch_date,
    engagement_rank::INT AS engagement_rank, engagement_percentile
FROM ${ranked_repos}
ORDER BY engagement_score DESC, full_name, batch_date, repo_id
LIMIT 100
