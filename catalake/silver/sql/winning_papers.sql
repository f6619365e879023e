-- The cleaned record that wins each paper, with its record id.
SELECT
    *,
    published_ts::DATE AS published_date,
    year(published_ts)::INT AS pub_year,
    month(published_ts)::INT AS pub_month,
    quarter(published_ts)::INT AS pub_quarter,
    coalesce(len(authors), 0)::INT AS author_count,
    coalesce(array_to_string(authors, ', '), '') AS authors_str,
    len(categories) > 1 AS is_cross_disciplinary,
    length(title) > 10 AND published_ts IS NOT NULL AND author_count > 0 AS is_high_quality
FROM (
    SELECT
        record_id, batch_date, paper_id,
        trim(regexp_replace(regexp_replace(title, '\\[a-zA-Z]+\{([^}]*)\}', '\1', 'g'), '\$[^$]*\$', '', 'g'), ' ')
            AS title,
        coalesce(summary, '') AS summary,
        authors,
        upper(trim(primary_category, ' ')) AS primary_category,
        coalesce(list_filter(categories, lambda name, place: list_position(categories, name) = place), [])
            AS categories,
        published, updated,
        coalesce(doi, '') AS doi,
        [${instant_of_text} FOR text IN [published]][1] AS published_ts,
        [${instant_of_text} FOR text IN [updated]][1] AS updated_ts
    FROM paper_records
    WHERE paper_id IS NOT NULL AND title IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY updated_ts DESC NULLS LAST, record_id) = 1
