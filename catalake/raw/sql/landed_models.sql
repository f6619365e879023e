-- The raw model records that the hits give, with their record ids.
SELECT
    hit_id AS record_id, batch_date,
    item_id AS model_id,
    string_split(item_id, '/')[1] AS author,
    string_split(item_id, '/')[-1] AS model_name,
    search_term AS pipeline_tag,
    if(json_exists(item, 'downloads'), try_cast(item ->> 'downloads' AS BIGINT), 0) AS downloads,
    if(json_exists(item, 'likes'), try_cast(item ->> 'likes' AS BIGINT), 0) AS likes,
    if(json_exists(item, 'tags'), try_cast(item -> 'tags' AS VARCHAR[]), []) AS tags,
    item ->> 'library_name' AS library_name,
    item ->> 'createdAt' AS created_at,
    item ->> 'lastModified' AS last_modified,
    if(json_exists(item, 'private'), try_cast(item ->> 'private' AS BOOLEAN), false) AS private,
    if(json_exists(item, 'gated'), item ->> 'gated', 'false') AS gated
FROM ${first_hits}
WHERE source = 'models'
