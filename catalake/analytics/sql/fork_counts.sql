SELECT
    count(*) AS total_repos,
    count(*) FILTER (is_fork IS FALSE) AS original_repos,
    count(*) FILTER (is_fork IS NOT FALSE) AS forked_repos
FROM repo_records
