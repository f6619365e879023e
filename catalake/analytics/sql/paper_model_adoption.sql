WITH cited AS (
    SELECT substr(tag, 7) AS paper_number, count(*) AS model_count, sum(downloads)::BIGINT AS total_downloads
    FROM (SELECT unnest(tags) AS tag, downloads FROM ${current_models})
    WHERE starts_with(tag, 'paper:')
    GROUP BY 1
), numbered AS (
    SELECT *, regexp_replace(string_split(paper_id, '/')[-1], 'v[0-9]+\z', '') AS paper_number
    FROM ${silver_papers}
    QUALIFY row_number() OVER (PARTITION BY paper_number ORDER BY updated_ts DESC NULLS LAST, paper_id) = 1
)
SELECT paper_number, paper_id, title, primary_category, model_count, total_downloads
FROM cited LEFT JOIN numbered USING (paper_number)
