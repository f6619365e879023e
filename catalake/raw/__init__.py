"""The raw layer: search result ingestion, landed file parsing and quality gates for both."""
