SELECT
    *,
    ((2 * total_downloads + model_count) // (2 * model_count))::DOUBLE AS avg_downloads,
    round(total_likes * log10(total_downloads + 1)) AS influence_score,
    (dense_rank() OVER (ORDER BY total_downloads DESC))::INT AS download_rank
FROM (
    SELECT
        author, count(*) AS model_count, sum(downloads)::BIGINT AS total_downloads,
        sum(likes)::BIGINT AS total_likes, max(downloads) AS top_model_downloads
    FROM ${silver_models}
    WHERE is_high_quality
    GROUP BY author
)
ORDER BY total_downloads DESC, author
LIMIT 25
