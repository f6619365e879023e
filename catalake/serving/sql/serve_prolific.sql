SELECT author, paper_count, category_breadth, categories_str, author_rank FROM ${prolific_authors}
ORDER BY author_rank, author
LIMIT 15
