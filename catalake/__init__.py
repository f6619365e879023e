"""Spark jobs that turn daily listings of repositories, models and papers into analytics tables."""

__version__ = "0.1.0"
