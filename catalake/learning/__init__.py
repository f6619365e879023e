"""Machine learning models trained on the silver tables and evaluated on held-out rows."""
