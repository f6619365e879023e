SELECT author, count(*) AS paper_count FROM (SELECT unnest(authors) AS author FROM paper_records) GROUP BY author
