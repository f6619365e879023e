"""I/O for input tables, lake tables and the shared scratch directory."""
