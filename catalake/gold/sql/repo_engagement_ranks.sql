SELECT repo_id, batch_date, engagement_score, engagement_rank, engagement_percentile FROM ${ranked_repos}
