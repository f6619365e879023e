SELECT model_id, batch_date, pipeline_tag, downloads, global_rank, rank_in_category, download_quartile
FROM ${ranked_models}
