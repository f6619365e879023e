SELECT
    * EXCLUDE (everything),
    (dense_rank() OVER (ORDER BY total_downloads DESC))::INT AS category_rank,
    lag(total_downloads) OVER (ORDER BY total_downloads DESC, pipeline_tag) AS prev_category_downloads,
    (20000 * total_downloads::HUGEINT + everything) // (2 * everything) / 100 AS download_share_pct
FROM (
    SELECT
        pipeline_tag, count(*) AS model_count, sum(downloads)::BIGINT AS total_downloads,
        sum(likes)::BIGINT AS total_likes, total_downloads // model_count AS avg_downloads,
        max(downloads) AS max_downloads, sum(sum(downloads)) OVER () AS everything
    FROM ${silver_models}
    WHERE is_high_quality
    GROUP BY pipeline_tag
)
