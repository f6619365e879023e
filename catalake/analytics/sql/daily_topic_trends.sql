WITH used AS (
    SELECT topic, batch_date, count(*) AS repo_count, sum(stars)::BIGINT AS total_stars FROM ${topic_uses} GROUP BY ALL
), calendar AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS prev_date
    FROM (SELECT DISTINCT batch_date FROM ${silver_repos} WHERE is_high_quality)
)
SELECT
    used.*,
    (dense_rank() OVER (PARTITION BY used.batch_date ORDER BY used.repo_count DESC))::INT AS topic_rank,
    CASE WHEN prev_date IS NOT NULL THEN used.repo_count - coalesce(earlier.repo_count, 0) END AS count_change
FROM used
JOIN calendar ON used.batch_date = calendar.batch_date
LEFT JOIN used earlier ON earlier.topic = used.topic AND earlier.batch_date = prev_date
