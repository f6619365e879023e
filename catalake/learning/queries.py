"""Prediction queries that run directly on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from catalake.learning import classifiers, forecast, themes
from catalake.silver.listings import MODELS, PAPERS, REPOS


def paper_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted categories of papers from the last week."""
    return classifiers.predict_paper_categories(PAPERS.from_inputs(spark, data_dir))


def model_task_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the task of new or unlabeled models."""
    return classifiers.predict_model_tasks(MODELS.current_from_inputs(spark, data_dir))


def star_gain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last week, returning each repository's predicted and actual star gain."""
    return forecast.forecast_star_gains(REPOS.from_inputs(spark, data_dir))


def repo_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each repository to one of twelve clusters learned from repository topics."""
    return themes.cluster_repos(REPOS.current_from_inputs(spark, data_dir))
