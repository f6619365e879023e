SELECT * EXCLUDE (top_repo_stars, avg_stars) FROM ${org_leaderboard}
ORDER BY org_rank, organization NULLS LAST
LIMIT 15
