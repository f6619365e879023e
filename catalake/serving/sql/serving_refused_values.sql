SELECT table_name, column_name, rule, value, count(*) AS row_count
FROM ${checked_values}
WHERE (rule = 'width' AND length(value) > width)
    OR (rule = 'required' AND content IS NOT NULL AND coalesce(value, '') = '')
GROUP BY table_name, column_name, rule, value
