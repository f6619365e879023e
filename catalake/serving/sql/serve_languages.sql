SELECT language, count(*) AS repo_count, sum(stars)::BIGINT AS total_stars
FROM ${top_repos}
WHERE language NOT IN ('', 'unknown')
GROUP BY language
