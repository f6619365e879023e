SELECT * EXCLUDE (top_model_downloads, avg_downloads) FROM ${author_leaderboard}
ORDER BY download_rank, author
LIMIT 15
