SELECT
    primary_category, batch_date,
    count(*) AS paper_count,
    (200 * sum(author_count) + paper_count) // (2 * paper_count) / 100 AS avg_authors_per_paper,
    max(author_count) AS max_authors,
    count(*) FILTER (is_cross_disciplinary) AS cross_disciplinary_count,
    (2000 * cross_disciplinary_count + paper_count) // (2 * paper_count) / 10 AS cross_disciplinary_pct,
    (dense_rank() OVER (ORDER BY count(*) DESC))::INT AS activity_rank,
    -- Readable names of the searched categories.
    CASE primary_category
        WHEN 'CS.AI' THEN 'Artificial Intelligence'
        WHEN 'CS.LG' THEN 'Machine Learning'
        WHEN 'CS.CL' THEN 'Computation & Language (NLP)'
        WHEN 'CS.CV' THEN 'Computer Vision'
        ELSE primary_category
    END AS category_label
FROM ${silver_papers}
WHERE is_high_quality
GROUP BY primary_category, batch_date
