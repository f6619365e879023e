-- The cleaned record that wins each model and day, with its record id.
SELECT
    *,
    [tag FOR tag IN tags IF NOT regexp_matches(tag, '^(region|deploy|base_model):')] AS clean_tags,
    len(clean_tags)::INT AS tags_count,
    downloads > 100 AND pipeline_tag IS NOT NULL AS is_high_quality
FROM (
    SELECT
        record_id, batch_date, model_id,
        lower(trim(coalesce(author, 'unknown'), ' ')) AS author,
        trim(model_name, ' ') AS model_name,
        lower(trim(pipeline_tag, ' ')) AS pipeline_tag,
        coalesce(downloads, 0) AS downloads,
        coalesce(likes, 0) AS likes,
        coalesce(list_filter(tags, lambda tag, place: list_position(tags, tag) = place), []) AS tags,
        coalesce(library_name, 'unknown') AS library_name,
        [${instant_of_text} FOR text IN [created_at]][1] AS created_at,
        [${instant_of_text} FOR text IN [last_modified]][1] AS last_modified,
        private, gated
    FROM model_records
    WHERE model_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY model_id, batch_date ORDER BY downloads DESC, record_id) = 1
