-- The raw paper records that the hits give, with their record ids.
SELECT
    hit_id AS record_id, batch_date,
    item_id AS paper_id,
    item ->> 'title' AS title,
    nullif(left(item ->> 'summary', 500), '') AS summary,
    [author ->> 'name' FOR author IN try_cast(item -> 'authors' AS JSON[])] AS authors,
    search_term AS primary_category,
    try_cast(item -> 'categories' AS VARCHAR[]) AS categories,
    item ->> 'published' AS published,
    item ->> 'updated' AS updated,
    item ->> 'doi' AS doi,
    item ->> 'pdf_url' AS pdf_url,
    item ->> 'comment' AS comment
FROM ${first_hits}
WHERE source = 'papers'
