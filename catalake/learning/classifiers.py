"""Classifiers that predict a paper's category from its text and a model's task from its tags."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalake.gold.papers import CATEGORY_LABELS
from catalake.operators.combine import lookup_join
from catalake.silver.listings import high_quality
from catalake.sources.scratch import materialize, materialize_with_metrics


def predict_paper_categories(papers: DataFrame, test_days: int = 7) -> DataFrame:
    """Train on titles and abstracts in the tracked categories; predict for the last ``test_days`` days."""
    tokens = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "title", "summary")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    labeled_df, metrics = materialize_with_metrics(
        high_quality(papers)
        .filter(F.col("primary_category").isin(*CATEGORY_LABELS))
        .select(
            "paper_id",
            "batch_date",
            F.col("primary_category").alias("actual"),
            tokens.alias("tokens"),
        ),
        latest=F.max("batch_date"),
    )
    age_days = F.datediff(F.lit(metrics["latest"]), "batch_date")
    return _classify(labeled_df, "paper_id", trains=age_days >= test_days).select(
        "paper_id",
        F.col("actual").alias("actual_category"),
        F.col("predicted").alias("predicted_category"),
    )


def predict_model_tasks(
    current_models: DataFrame, cutoff: datetime = datetime(2025, 1, 1, tzinfo=UTC)
) -> DataFrame:
    """Train on the tags and library of labeled models created before ``cutoff``; predict tasks for the rest."""
    tokens = F.array_append("clean_tags", F.concat(F.lit("library="), "library_name"))
    features_df = materialize(
        current_models.select(
            "model_id",
            "created_at",
            F.col("pipeline_tag").alias("actual"),
            tokens.alias("tokens"),
        )
    )
    is_training_row = F.col("actual").isNotNull() & F.coalesce(
        F.col("created_at") < cutoff, F.lit(False)
    )
    return _classify(features_df, "model_id", is_training_row).select(
        "model_id",
        F.col("actual").alias("actual_task"),
        F.col("predicted").alias("predicted_task"),
    )


def _classify(df: DataFrame, key_col: str, trains: Column) -> DataFrame:
    """Fit ``actual`` from ``tokens`` on the rows matching ``trains``; return the other rows with ``predicted``.

    Uses complement naive Bayes (Rennie, Shih, Teevan and Karger, ICML 2003), which estimates each class from
    the rows outside it, so minority classes are estimated as well as majority ones. The model is a sparse
    table of co-occurring token-class pairs that is joined to the input, so it scales to any number of tokens
    or classes. Ties are broken by class name, ascending.
    """
    # Append a sentinel token to every row so that all classes get a score, even for rows with no known tokens.
    exploded_df = df.withColumn("token", F.explode(F.array_append("tokens", "")))
    token_class_counts_df = materialize(
        exploded_df.filter(trains)
        .groupBy("token", F.col("actual").alias("predicted"))
        .count()
    )
    token_counts_df, totals = materialize_with_metrics(
        token_class_counts_df.groupBy("token").agg(F.sum("count").alias("of_token")),
        uses=F.sum("of_token"),
        tokens=F.count("*"),
    )
    class_counts_df = token_class_counts_df.groupBy("predicted").agg(
        F.sum("count").alias("of_class")
    )

    # Each token occurrence scores -log((of_token - count + 1) / (uses - of_class + tokens)). Dropping the
    # class-independent term leaves a base per known token, plus a gain only for co-occurring token-class pairs.
    weights_df = lookup_join(
        lookup_join(token_class_counts_df, token_counts_df, ["token"]),
        class_counts_df,
        ["predicted"],
    ).select(
        "token",
        "predicted",
        (F.log1p("of_token") - F.log1p(F.col("of_token") - F.col("count"))).alias(
            "gain"
        ),
        F.log((totals["uses"] or 0) + totals["tokens"] - F.col("of_class")).alias(
            "base"
        ),
    )
    score = F.round(F.sum("gain") + F.max(F.col("known") * F.col("base")), 9)
    predictions_df = (
        exploded_df.filter(~trains)
        .select(key_col, "token")
        .join(token_counts_df, "token", "left_semi")
        .withColumn("known", F.count("*").over(Window.partitionBy(key_col)))
        .join(weights_df, "token")
        .groupBy(key_col, "predicted")
        .agg((-score).alias("loss"))
        .groupBy(key_col)
        .agg(F.min(F.struct("loss", "predicted"))["predicted"].alias("predicted"))
    )
    return df.filter(~trains).join(predictions_df, key_col, "left")
