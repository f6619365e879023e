SELECT
    array_to_string(list_sort(list_distinct(categories)), ' + ') AS category_combo,
    count(*) AS paper_count,
    (sum(author_count) // count(*))::BIGINT AS avg_authors,
    (dense_rank() OVER (ORDER BY count(*) DESC))::INT AS combo_rank
FROM ${silver_papers}
WHERE is_high_quality AND is_cross_disciplinary
GROUP BY category_combo
