SELECT model_id, author, model_name, pipeline_tag, library_name, tags_count, created_at FROM ${current_models}
