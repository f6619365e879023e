SELECT
    record_id, batch_date, full_name, stars, forks,
    stars + 2 * forks AS engagement_score,
    CASE WHEN stars >= 10000 THEN 'large' WHEN stars >= 1000 THEN 'medium' ELSE 'small' END AS size_category
FROM repo_records
