SELECT
    source, batch_date,
    count(*) FILTER (verdict = 'ok') AS accepted_files,
    count(*) FILTER (verdict <> 'ok') AS rejected_files,
    sum(if(verdict = 'ok', record_count, 0))::BIGINT AS accepted_records
FROM ${validate_landed_files}
GROUP BY ALL
