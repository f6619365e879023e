-- Every high-quality model listing with its download ranks and quartile.
SELECT
    *,
    dense_rank() OVER (ORDER BY downloads DESC) AS global_rank,
    dense_rank() OVER (PARTITION BY pipeline_tag ORDER BY downloads DESC) AS rank_in_category,
    (ntile(4) OVER (ORDER BY downloads, model_id, batch_date))::INT AS download_quartile
FROM ${silver_models}
WHERE is_high_quality
