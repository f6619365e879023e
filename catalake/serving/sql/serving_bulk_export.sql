SELECT
    nullif(author, '') AS author, paper_count, category_breadth,
    concat(
        '{',
        array_to_string(
            ['"' || replace(replace(name, '\', '\\'), '"', '\"') || '"' FOR name IN categories_published_in], ','
        ),
        '}'
    ) AS categories_published_in,
    nullif(categories_str, '') AS categories_str
FROM ${author_categories}
