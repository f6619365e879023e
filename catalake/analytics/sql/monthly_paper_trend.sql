SELECT year(instant)::INT AS pub_year, month(instant)::INT AS pub_month, primary_category, count(*) AS paper_count
FROM (SELECT published AS text, ${instant_of_text} AS instant, primary_category FROM paper_records)
WHERE instant IS NOT NULL
GROUP BY ALL
