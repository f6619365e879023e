SELECT
    *,
    total_stars // repo_count AS avg_stars_per_repo,
    (dense_rank() OVER (ORDER BY repo_count DESC))::INT AS topic_rank
FROM (SELECT topic, count(*) AS repo_count, sum(stars)::BIGINT AS total_stars FROM ${topic_uses} GROUP BY topic)
