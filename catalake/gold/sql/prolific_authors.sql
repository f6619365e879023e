SELECT
    author, paper_count, category_breadth,
    (dense_rank() OVER (ORDER BY paper_count DESC))::INT AS author_rank,
    categories_published_in, categories_str
FROM ${author_categories}
WHERE paper_count >= 2
ORDER BY paper_count DESC, author
LIMIT 50
