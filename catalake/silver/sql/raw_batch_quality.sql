WITH checked AS (
    SELECT
        'repos' AS source, batch_date,
        repo_id IS NULL OR name IS NULL OR stars IS NULL AS incomplete,
        concat(name, full_name, description, language, owner_login, owner_type, created_at, updated_at, pushed_at,
            license, html_url) <> ''
            OR repo_id <> 0 OR stars <> 0 OR forks <> 0 OR watchers <> 0 OR open_issues <> 0 OR size_kb <> 0
            OR len(topics) > 0 OR is_fork AS has_content
    FROM repo_records
    UNION ALL
    SELECT
        'models', batch_date,
        model_id IS NULL OR author IS NULL OR downloads IS NULL,
        concat(model_id, author, model_name, pipeline_tag, library_name, created_at, last_modified, gated) <> ''
            OR downloads <> 0 OR likes <> 0 OR len(tags) > 0 OR private
    FROM model_records
    UNION ALL
    SELECT
        'papers', batch_date,
        paper_id IS NULL OR title IS NULL OR published IS NULL,
        concat(paper_id, title, summary, primary_category, published, updated, doi, pdf_url, comment) <> ''
            OR len(authors) > 0 OR len(categories) > 0
    FROM paper_records
), calendar AS (
    SELECT unnest(['repos', 'models', 'papers']) AS source, day::DATE AS batch_date
    FROM (SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS day FROM checked)
)
SELECT
    source, batch_date,
    count(incomplete) AS record_count,
    count(*) FILTER (incomplete) AS incomplete_records,
    count(incomplete) FILTER (has_content IS NOT TRUE) AS empty_records,
    CASE WHEN record_count = 0 THEN 'missing' WHEN record_count < 50 THEN 'too_few_records' ELSE 'ok' END AS status
FROM calendar LEFT JOIN checked USING (source, batch_date)
GROUP BY source, batch_date
