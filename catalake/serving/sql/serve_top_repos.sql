SELECT full_name, owner, language, stars, forks, engagement_score, engagement_rank, topics_count
FROM ${top_repos}
ORDER BY engagement_rank, full_name, batch_date, stars DESC
LIMIT 20
