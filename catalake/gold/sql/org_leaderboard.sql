SELECT
    owner_login AS organization, n AS repo_count, stars AS total_stars, forks AS total_forks, most AS top_repo_stars,
    ((2 * stars + n) // (2 * n))::DOUBLE AS avg_stars,
    (dense_rank() OVER (ORDER BY stars DESC))::INT AS org_rank
FROM (
    SELECT owner_login, count(*) AS n, max(stars) AS most, sum(stars)::BIGINT AS stars, sum(forks)::BIGINT AS forks
    FROM ${silver_repos}
    WHERE is_high_quality AND owner_type = 'Organization'
    GROUP BY owner_login
)
ORDER BY stars DESC, owner_login NULLS LAST
LIMIT 20
