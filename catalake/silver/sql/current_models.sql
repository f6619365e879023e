-- Each model's newest listing.
SELECT * FROM ${silver_models} QUALIFY batch_date = max(batch_date) OVER (PARTITION BY model_id)
