SELECT
    file_id, collector_id, source, batch_date,
    len(records) AS record_count,
    CASE
        WHEN len(records) = 0 THEN []
        WHEN len(records) > 0 THEN [name FOR name IN required IF NOT list_contains(json_keys(records[1]), name)]
    END AS missing_fields,
    len([
        record FOR record IN records
        IF list_has_all(['null', '0', '0.0', 'false', '""', '[]', '{}'],
            [value::VARCHAR FOR value IN json_extract(record, '$.*')])
    ]) AS empty_records,
    CASE
        WHEN envelope IS NULL THEN 'invalid_json'
        WHEN record_count < if(source IN ('repos', 'models', 'papers'), 50, 10) THEN 'too_few_records'
        WHEN len(missing_fields) > 0 THEN 'missing_fields'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT
        *,
        CASE source
            WHEN 'repos' THEN ['repo_id', 'name', 'stars']
            WHEN 'models' THEN ['model_id', 'author', 'downloads']
            WHEN 'papers' THEN ['paper_id', 'title', 'published']
            ELSE []
        END AS required
    FROM ${parsed_files}
)
