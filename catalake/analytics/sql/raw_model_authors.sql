SELECT author, count(*) AS model_count, sum(downloads)::BIGINT AS total_downloads, sum(likes)::BIGINT AS total_likes
FROM model_records
GROUP BY author
