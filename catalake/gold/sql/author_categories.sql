SELECT
    author, paper_count,
    len(names) AS category_breadth,
    names AS categories_published_in,
    coalesce(array_to_string(names, ', '), '') AS categories_str
FROM (
    SELECT author, count(*) AS paper_count, list_sort(list_distinct(list(primary_category))) AS names
    FROM (SELECT unnest(authors) AS author, primary_category FROM ${silver_papers} WHERE is_high_quality)
    WHERE author IS NOT NULL
    GROUP BY author
)
