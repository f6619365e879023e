SELECT
    model_id, record_id, batch_date, author, model_name, pipeline_tag, downloads, likes, tags, library_name, created_at
FROM model_records
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY record_id) = 1
