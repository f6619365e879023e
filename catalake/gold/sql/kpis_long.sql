SELECT
    CASE
        WHEN regexp_matches(metric, 'repo|stars|forks|languages|owners') THEN 'repos'
        WHEN regexp_matches(metric, 'paper|categor') THEN 'papers'
        ELSE 'models'
    END AS source,
    metric,
    CASE WHEN json_type(figures, metric) <> 'VARCHAR' THEN (figures ->> metric)::DOUBLE END AS number_value,
    CASE WHEN json_type(figures, metric) = 'VARCHAR' THEN figures ->> metric END AS text_value
FROM (SELECT to_json(kpis) AS figures, unnest(json_keys(to_json(kpis))) AS metric FROM ${executive_kpis} kpis)
WHERE metric <> 'batch_date'
