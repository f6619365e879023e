"""Analytics queries that run directly on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from catalake.analytics import estimates, explore, links, networks, trends
from catalake.silver.listings import MODELS, PAPERS, REPOS
from catalake.sources.inputs import read_records


def raw_top_starred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten raw repository records with the most stars."""
    return explore.get_top_starred_repos(read_records(spark, data_dir, "repos"))


def fork_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count originals and forks in the raw repository records."""
    return explore.fork_counts(read_records(spark, data_dir, "repos"))


def repo_size_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw repository record with an engagement score and a size category."""
    return explore.add_size_categories(read_records(spark, data_dir, "repos"))


def raw_language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repository record counts and stars by raw language value."""
    return explore.aggregate_by_raw_language(read_records(spark, data_dir, "repos"))


def distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw model records by model ID."""
    return explore.deduplicate_models(read_records(spark, data_dir, "models"))


def raw_task_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most downloaded raw model records per task, including ties."""
    return explore.get_top_models_by_task(read_records(spark, data_dir, "models"))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each tag in the raw model records."""
    return explore.count_array_elements(
        read_records(spark, data_dir, "models"), "tags", "tag", "tag_count"
    )


def raw_model_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum downloads and likes per author in the raw model records."""
    return explore.model_authors(read_records(spark, data_dir, "models"))


def raw_category_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw paper record count and average author count per category."""
    return explore.aggregate_papers_by_category(read_records(spark, data_dir, "papers"))


def raw_paper_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each author in the raw paper records."""
    return explore.count_array_elements(
        read_records(spark, data_dir, "papers"), "authors", "author", "paper_count"
    )


def monthly_paper_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw paper records by publication month and category."""
    return explore.count_papers_by_month(read_records(spark, data_dir, "papers"))


def task_downloads_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot model downloads to one row per day and one column per task."""
    return trends.pivot_daily_downloads_by_task(MODELS.from_inputs(spark, data_dir))


def model_download_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's download growth between consecutive listings."""
    return trends.compute_download_growth(MODELS.from_inputs(spark, data_dir))


def daily_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's daily usage, rank and change in usage since the previous batch."""
    return trends.daily_topic_trends(REPOS.from_inputs(spark, data_dir))


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 repositories by stars gained per day over at least a week."""
    return trends.trending_repos(REPOS.from_inputs(spark, data_dir))


def repo_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each repository's name, owner, language and license."""
    return trends.build_attribute_history(REPOS.from_inputs(spark, data_dir))


def repo_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, retained and dropped repositories between consecutive batches."""
    return trends.compute_batch_changes(REPOS.from_inputs(spark, data_dir))


def publisher_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify accounts by whether they publish repositories, models or both."""
    return links.publisher_footprint(
        REPOS.current_from_inputs(spark, data_dir),
        MODELS.current_from_inputs(spark, data_dir),
    )


def paper_model_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model counts and downloads for each paper cited in model tags."""
    return links.compute_paper_adoption(
        MODELS.current_from_inputs(spark, data_dir), PAPERS.from_inputs(spark, data_dir)
    )


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring topic pairs and their lift."""
    return links.find_topic_pairs(REPOS.current_from_inputs(spark, data_dir))


def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct repositories, owners, models and authors per day and trailing week."""
    return estimates.estimate_distinct_counts(
        REPOS.from_inputs(spark, data_dir), MODELS.from_inputs(spark, data_dir)
    )


def approx_download_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate download percentiles per task."""
    return estimates.estimate_download_percentiles(MODELS.from_inputs(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tags in the raw model records, with estimated counts."""
    return estimates.find_frequent_tags(read_records(spark, data_dir, "models"))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph."""
    return networks.coauthor_groups(PAPERS.from_inputs(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank in the author-paper graph."""
    return networks.author_influence(PAPERS.from_inputs(spark, data_dir))


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model's root ancestor."""
    return networks.resolve_model_lineage(MODELS.current_from_inputs(spark, data_dir))
