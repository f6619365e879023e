-- One row per use of a meaningful topic on a high-quality listing.
SELECT * FROM (SELECT batch_date, stars, unnest(topics) AS topic FROM ${silver_repos} WHERE is_high_quality)
WHERE length(topic) > 2
