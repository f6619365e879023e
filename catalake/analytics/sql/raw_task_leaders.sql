SELECT
    pipeline_tag,
    (rank() OVER (PARTITION BY pipeline_tag ORDER BY downloads DESC NULLS LAST))::INT AS download_rank,
    model_id, batch_date, downloads, likes
FROM model_records
QUALIFY download_rank <= 3
