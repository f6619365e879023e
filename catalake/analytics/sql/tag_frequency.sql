SELECT tag, count(*) AS tag_count FROM (SELECT unnest(tags) AS tag FROM model_records) GROUP BY tag
