SELECT
    language, n AS repo_count, stars / n AS avg_stars, most AS max_stars, forks AS total_forks, stars AS total_stars,
    (dense_rank() OVER (ORDER BY n DESC))::INT AS language_rank,
    n / everything AS share_pct,
    (20000 * sum(n) OVER (ORDER BY n DESC, language) + everything) // (2 * everything) / 10000 AS cumulative_share
FROM (
    SELECT
        language, count(*) AS n, sum(count(*)) OVER () AS everything,
        max(stars) AS most, sum(stars)::BIGINT AS stars, sum(forks)::BIGINT AS forks
    FROM ${silver_repos}
    WHERE is_high_quality
    GROUP BY language
)
