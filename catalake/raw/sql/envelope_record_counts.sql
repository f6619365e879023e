SELECT
    source, batch_date,
    count(*) AS file_count,
    count(*) - count(envelope) AS invalid_files,
    sum(declared)::BIGINT AS declared_records,
    sum(actual)::BIGINT AS actual_records,
    count(*) FILTER (declared <> actual) AS miscounted_files
FROM (
    SELECT
        *,
        if(json_type(envelope, 'record_count') IN ('BIGINT', 'UBIGINT'), (envelope ->> 'record_count')::BIGINT, 0)
            AS declared,
        coalesce(len(records), 0) AS actual
    FROM ${parsed_files}
)
GROUP BY ALL
