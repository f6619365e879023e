"""The serving layer: a validated star schema, dashboard queries and monitoring."""
