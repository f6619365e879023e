SELECT repo_id, full_name, owner_login AS owner, language, license, created_at, topics_count, is_fork
FROM ${current_repos}
