SELECT repo_id, batch_date, record_id, full_name, owner_login, language, stars, forks, topics_count, is_high_quality
FROM ${winning_repos}
