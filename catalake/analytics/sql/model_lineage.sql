WITH RECURSIVE parents AS (
    SELECT model_id, [substr(tag, 12) FOR tag IN tags IF starts_with(tag, 'base_model:')][1] AS parent_id
    FROM ${current_models}
), walks AS (
    SELECT model_id AS origin, model_id AS reached, [model_id] AS path FROM parents
    UNION ALL
    SELECT origin, parent_id, list_append(path, parent_id)
    FROM walks JOIN parents ON reached = model_id
    WHERE parent_id IS NOT NULL AND NOT list_contains(path, parent_id)
), ends AS (
    SELECT origin, reached, len(path) - 1 AS links, if(model_id IS NULL, 'unlisted_root', 'listed_root') AS ending
    FROM walks LEFT JOIN parents ON reached = model_id
    WHERE parent_id IS NULL
)
SELECT model_id, parent_id, reached AS root_id, links::INT AS depth, coalesce(ending, 'cycle') AS status
FROM parents LEFT JOIN ends ON model_id = origin
