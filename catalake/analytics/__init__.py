"""Analytics beyond the gold tables: raw data exploration, trends, links, graphs and approximate aggregates."""
