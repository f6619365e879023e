WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY repo_id ORDER BY batch_date)
            - row_number() OVER (PARTITION BY repo_id, full_name, owner_login, language, license ORDER BY batch_date)
            AS run
    FROM ${silver_repos}
), versions AS (
    SELECT repo_id, full_name, owner_login, language, license, run, min(batch_date) AS valid_from, count(*) AS days
    FROM runs
    GROUP BY ALL
)
SELECT
    repo_id, (row_number() OVER history)::INT AS version_no, full_name, owner_login AS owner, language, license,
    valid_from, lead(valid_from) OVER history AS valid_to, days AS listed_days
FROM versions
WINDOW history AS (PARTITION BY repo_id ORDER BY valid_from)
