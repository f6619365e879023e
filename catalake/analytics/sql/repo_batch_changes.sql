WITH listed AS (
    SELECT repo_id, batch_date, stars, min(batch_date) OVER (PARTITION BY repo_id) AS debut FROM ${silver_repos}
), calendar AS (
    SELECT batch_date, lag(batch_date) OVER days AS prev_date, lag(count(*), 1, 0) OVER days AS prev_size
    FROM listed
    GROUP BY batch_date
    WINDOW days AS (ORDER BY batch_date)
)
SELECT
    today.batch_date, prev_date,
    count(*) FILTER (today.debut = today.batch_date) AS new_repos,
    count(*) FILTER (today.debut < today.batch_date AND earlier.repo_id IS NULL) AS returned_repos,
    count(earlier.repo_id) AS kept_repos,
    prev_size - kept_repos AS dropped_repos,
    coalesce(sum(today.stars - earlier.stars), 0)::BIGINT AS star_change
FROM listed today
JOIN calendar ON today.batch_date = calendar.batch_date
LEFT JOIN listed earlier ON earlier.repo_id = today.repo_id AND earlier.batch_date = prev_date
GROUP BY today.batch_date, prev_date, prev_size
