-- The cleaned record that wins each repository and day, with its record id.
SELECT *, len(topics)::INT AS topics_count, language <> 'unknown' AND stars > 0 AS is_high_quality
FROM (
    SELECT
        record_id, batch_date, repo_id,
        trim(name, ' ') AS name,
        trim(full_name, ' ') AS full_name,
        coalesce(description, '') AS description,
        coalesce(stars, 0) AS stars,
        coalesce(forks, 0) AS forks,
        coalesce(watchers, 0) AS watchers,
        coalesce(open_issues, 0) AS open_issues,
        lower(trim(coalesce(language, 'Unknown'), ' ')) AS language,
        coalesce(topics, []) AS topics,
        lower(trim(owner_login, ' ')) AS owner_login,
        owner_type,
        [${instant_of_text} FOR text IN [created_at]][1] AS created_at,
        [${instant_of_text} FOR text IN [updated_at]][1] AS updated_at,
        is_fork,
        coalesce(license, 'Unknown') AS license,
        coalesce(size_kb, 0) AS size_kb
    FROM repo_records
    WHERE repo_id IS NOT NULL AND full_name IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY repo_id, batch_date ORDER BY stars DESC, record_id) = 1
