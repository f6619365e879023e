"""Gold layer: leaderboards, shares and KPIs computed from high-quality silver rows.

Counts are at listing grain: over several days, a repository or model counts once per day.
All limits and running totals break ties by name, so results are deterministic.
"""
