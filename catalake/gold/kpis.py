"""KPIs across repositories, models and papers.

Each source is aggregated separately, then the partial results are unioned and merged into one row. This
avoids joins, so a source with no high-quality rows yields zeros and nulls instead of dropping the row.

Each source is scanned once. Its listings are pre-aggregated by the distinct-count columns, so the
expensive distinct counts run over the subtotals rather than the individual listings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.operators.combine import union_by_name

# Metric name -> (source, data type), in output column order.
METRICS = {
    "total_repos": ("repos", "bigint"),
    "total_stars": ("repos", "bigint"),
    "total_forks": ("repos", "bigint"),
    "max_repo_stars": ("repos", "bigint"),
    "unique_languages": ("repos", "bigint"),
    "unique_owners": ("repos", "bigint"),
    "total_models": ("models", "bigint"),
    "total_downloads": ("models", "bigint"),
    "total_likes": ("models", "bigint"),
    "max_model_downloads": ("models", "bigint"),
    "unique_authors": ("models", "bigint"),
    "unique_pipeline_types": ("models", "bigint"),
    "total_papers": ("papers", "bigint"),
    "avg_authors_per_paper": ("papers", "double"),
    "unique_categories": ("papers", "bigint"),
    "cross_disciplinary_papers": ("papers", "bigint"),
    "top_repo_name": ("repos", "string"),
    "top_repo_stars": ("repos", "bigint"),
    "top_model_id": ("models", "string"),
    "top_model_downloads_val": ("models", "bigint"),
    "top_research_category": ("papers", "string"),
}
METRIC_TYPES = {name: data_type for name, (_, data_type) in METRICS.items()}

_COUNT_METRICS = (
    "total_repos",
    "total_models",
    "total_papers",
    *(name for name in METRICS if name.startswith("unique_")),
)


def executive_kpis(repos: DataFrame, models: DataFrame, papers: DataFrame) -> DataFrame:
    """Aggregate all inputs into exactly one KPI row, dated with the latest repository batch date."""
    return _combine_metrics(repos, models, papers, by=[]).withColumnRenamed(
        "latest_repo_batch", "batch_date"
    )


def daily_kpis(repos: DataFrame, models: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute the KPIs for each batch date in any source, including dates with only low-quality rows."""
    return _combine_metrics(repos, models, papers, by=["batch_date"]).drop(
        "latest_repo_batch"
    )


def unpivot_metrics(kpis_df: DataFrame) -> DataFrame:
    """Unpivot a KPI row into one row per metric, with separate columns for numeric and text values."""

    def build_metric_struct(name: str, source: str, data_type: str) -> Column:
        number_value, text_value = (
            (F.lit(None), F.col(name))
            if data_type == "string"
            else (F.col(name), F.lit(None))
        )
        return F.struct(
            F.lit(source).alias("source"),
            F.lit(name).alias("metric"),
            number_value.cast("double").alias("number_value"),
            text_value.cast("string").alias("text_value"),
        )

    return kpis_df.select(
        F.inline(
            F.array(
                *(build_metric_struct(name, *spec) for name, spec in METRICS.items())
            )
        )
    )


def _combine_metrics(
    repos: DataFrame, models: DataFrame, papers: DataFrame, by: Sequence[str]
) -> DataFrame:
    source_metrics_df = union_by_name(
        [
            _aggregate_repo_metrics(repos, by),
            _aggregate_model_metrics(models, by),
            _aggregate_paper_metrics(papers, by),
        ]
    )
    merged_df = source_metrics_df.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in ("latest_repo_batch", *METRICS))
    )
    return merged_df.fillna(0, _COUNT_METRICS)


def _aggregate_repo_metrics(repos: DataFrame, by: Sequence[str]) -> DataFrame:
    subtotals_df = (
        _mask_low_quality_values(
            repos, "owner_login", "language", "full_name", "stars", "forks"
        )
        .groupBy("owner_login", "language", *by)
        .agg(
            F.count("stars").alias("listings"),
            F.sum("stars").alias("stars"),
            F.sum("forks").alias("forks"),
            _top_name_by_amount("full_name", "stars").alias("leader"),
            F.max("batch_date").alias("latest"),
        )
    )
    top_repo = F.min("leader")
    return subtotals_df.groupBy(*by).agg(
        F.sum("listings").alias("total_repos"),
        F.sum("stars").alias("total_stars"),
        F.sum("forks").alias("total_forks"),
        F.count_distinct("language").alias("unique_languages"),
        F.count_distinct("owner_login").alias("unique_owners"),
        top_repo["amount"].alias("max_repo_stars"),
        top_repo["amount"].alias("top_repo_stars"),
        top_repo["name"].alias("top_repo_name"),
        F.max("latest").alias("latest_repo_batch"),
    )


def _aggregate_model_metrics(models: DataFrame, by: Sequence[str]) -> DataFrame:
    subtotals_df = (
        _mask_low_quality_values(
            models, "author", "pipeline_tag", "model_id", "downloads", "likes"
        )
        .groupBy("author", "pipeline_tag", *by)
        .agg(
            F.count("downloads").alias("listings"),
            F.sum("downloads").alias("downloads"),
            F.sum("likes").alias("likes"),
            _top_name_by_amount("model_id", "downloads").alias("leader"),
        )
    )
    top_model = F.min("leader")
    return subtotals_df.groupBy(*by).agg(
        F.sum("listings").alias("total_models"),
        F.sum("downloads").alias("total_downloads"),
        F.sum("likes").alias("total_likes"),
        F.count_distinct("author").alias("unique_authors"),
        F.count_distinct("pipeline_tag").alias("unique_pipeline_types"),
        top_model["amount"].alias("max_model_downloads"),
        top_model["amount"].alias("top_model_downloads_val"),
        top_model["name"].alias("top_model_id"),
    )


def _aggregate_paper_metrics(papers: DataFrame, by: Sequence[str]) -> DataFrame:
    subtotals_df = (
        _mask_low_quality_values(
            papers, "primary_category", "author_count", "is_cross_disciplinary"
        )
        .groupBy("primary_category", *by)
        .agg(
            F.nullifzero(F.count("author_count")).alias("papers"),
            F.sum("author_count").alias("authors"),
            F.sum(F.col("is_cross_disciplinary").cast("int")).alias("crossing"),
        )
    )
    return subtotals_df.groupBy(*by).agg(
        F.sum("papers").alias("total_papers"),
        (F.sum("authors") / F.sum("papers")).alias("avg_authors_per_paper"),
        F.count("primary_category").alias("unique_categories"),
        F.sum("crossing").alias("cross_disciplinary_papers"),
        _top_name_by_amount("primary_category", "papers")["name"].alias(
            "top_research_category"
        ),
    )


def _mask_low_quality_values(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``batch_date`` and ``columns``, setting ``columns`` to null for low-quality rows."""
    is_high_quality = F.col("is_high_quality")
    return df.select(
        "batch_date",
        *(F.when(is_high_quality, F.col(name)).alias(name) for name in columns)
    )


def _top_name_by_amount(name_col: str, amount_col: str) -> Column:
    """Aggregate to a struct with the highest amount and its name; break ties by name ascending, nulls last.

    Per-group results can be re-aggregated with ``min`` to get the overall top entry.
    """
    amount, name = F.col(amount_col), F.col(name_col)
    sort_key = F.struct(
        -amount, name.isNull(), name.alias("name"), amount.alias("amount")
    )
    return F.min(F.when(amount.isNotNull(), sort_key))
