SELECT
    task_filter,
    (row_number() OVER (
        PARTITION BY task_filter
        ORDER BY if(task_filter = 'All', global_rank, rank_in_category), model_id, batch_date
    ))::INT AS list_pos,
    model_id, author, pipeline_tag, downloads, likes, rank_in_category, global_rank
FROM (SELECT *, unnest(['All', pipeline_tag]) AS task_filter FROM ${top_models})
QUALIFY list_pos <= 10
