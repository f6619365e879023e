SELECT
    batch_date, repo_id, name, full_name, stars, forks, language, owner_login AS owner, owner_type, topics,
    created_at, is_fork, license
FROM repo_records
ORDER BY stars DESC NULLS LAST, record_id
LIMIT 10
