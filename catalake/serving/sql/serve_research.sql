SELECT primary_category, category_label, paper_count, avg_authors_per_paper, cross_disciplinary_pct, activity_rank
FROM ${category_trends}
