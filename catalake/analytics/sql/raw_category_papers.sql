SELECT primary_category, count(*) AS paper_count, avg(coalesce(len(authors), 0)) AS avg_authors
FROM paper_records
GROUP BY primary_category
