SELECT
    language, count(*) AS repo_count,
    (sum(stars) // nullif(count(stars), 0))::BIGINT AS avg_stars, max(stars) AS max_stars
FROM repo_records
WHERE language IS NOT NULL
GROUP BY language
