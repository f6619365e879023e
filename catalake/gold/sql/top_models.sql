SELECT
    model_id, author, pipeline_tag, downloads, likes, library_name, tags_count, batch_date,
    rank_in_category::INT AS rank_in_category, global_rank::INT AS global_rank, download_quartile
FROM ${ranked_models}
WHERE rank_in_category <= 5
