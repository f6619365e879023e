-- Each repository's newest listing.
SELECT * FROM ${silver_repos} QUALIFY batch_date = max(batch_date) OVER (PARTITION BY repo_id)
