"""The silver layer: typed, cleaned and deduplicated listings with a quality flag."""
