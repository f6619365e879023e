SELECT
    pipeline_tag, count(*) AS model_count,
    sum(downloads)::BIGINT AS total_downloads, sum(likes)::BIGINT AS total_likes
FROM ${current_models}
WHERE is_high_quality
GROUP BY pipeline_tag
