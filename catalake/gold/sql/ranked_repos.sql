-- Every high-quality repository listing with its engagement figures.
SELECT
    *,
    dense_rank() OVER (ORDER BY engagement_score DESC) AS engagement_rank,
    percent_rank() OVER (ORDER BY engagement_score) AS engagement_percentile
FROM (SELECT *, stars + 2 * forks AS engagement_score FROM ${silver_repos} WHERE is_high_quality)
