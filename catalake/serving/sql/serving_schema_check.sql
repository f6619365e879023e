SELECT
    table_name, column_name, rule,
    CASE rule
        WHEN 'width' THEN count(*) FILTER (length(value) > width)
        WHEN 'required' THEN count(content) FILTER (coalesce(value, '') = '')
        ELSE count(value) - count(DISTINCT value)
    END AS violations
FROM ${checked_values}
GROUP BY table_name, column_name, rule
