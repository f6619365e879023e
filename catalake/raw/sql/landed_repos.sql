-- The raw repository records that the hits give, with their record ids.
SELECT
    hit_id AS record_id, batch_date,
    try_cast(item_id AS BIGINT) AS repo_id,
    item ->> 'name' AS name,
    item ->> 'full_name' AS full_name,
    item ->> 'description' AS description,
    if(json_exists(item, 'stargazers_count'), try_cast(item ->> 'stargazers_count' AS BIGINT), 0) AS stars,
    if(json_exists(item, 'forks_count'), try_cast(item ->> 'forks_count' AS BIGINT), 0) AS forks,
    if(json_exists(item, 'watchers_count'), try_cast(item ->> 'watchers_count' AS BIGINT), 0) AS watchers,
    if(json_exists(item, 'open_issues_count'), try_cast(item ->> 'open_issues_count' AS BIGINT), 0) AS open_issues,
    item ->> 'language' AS language,
    if(json_exists(item, 'topics'), try_cast(item -> 'topics' AS VARCHAR[]), []) AS topics,
    item ->> '$.owner.login' AS owner_login,
    item ->> '$.owner.type' AS owner_type,
    item ->> 'created_at' AS created_at,
    item ->> 'updated_at' AS updated_at,
    item ->> 'pushed_at' AS pushed_at,
    if(json_exists(item, 'size'), try_cast(item ->> 'size' AS BIGINT), 0) AS size_kb,
    if(json_exists(item, 'fork'), try_cast(item ->> 'fork' AS BOOLEAN), false) AS is_fork,
    item ->> '$.license.spdx_id' AS license,
    item ->> 'html_url' AS html_url
FROM ${first_hits}
WHERE source = 'repos'
