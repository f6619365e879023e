SELECT pipeline_tag, model_count, total_downloads, download_share_pct, category_rank FROM ${task_summary}
