WITH listed AS (SELECT * FROM ${silver_repos} WHERE is_high_quality), gains AS (
    SELECT
        today.batch_date, today.repo_id, today.full_name, today.stars,
        base.batch_date AS base_date, base.stars AS base_stars,
        (today.stars - base.stars) / (today.batch_date - base.batch_date) AS stars_per_day
    FROM listed today ASOF JOIN listed base ON today.repo_id = base.repo_id AND today.batch_date - 7 >= base.batch_date
)
SELECT *, (row_number() OVER (PARTITION BY batch_date ORDER BY stars_per_day DESC, repo_id))::INT AS trend_pos
FROM gains
QUALIFY trend_pos <= 20
