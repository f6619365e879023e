"""Short-term forecasts of each repository's star gain."""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalake.silver.listings import high_quality
from catalake.sources.scratch import materialize_with_metrics

_LOOKBACK_HORIZONS = 3
# Gives the growth-rate baseline about the weight of one training example, regardless of training set size.
_RIDGE_PENALTY = 1.0


def forecast_star_gains(
    repos: DataFrame, horizon: int = 7, holdout: int = 7
) -> DataFrame:
    """Predict each repository's star gain over ``horizon`` days, starting ``holdout`` days before the latest batch.

    The model extrapolates the historical growth rate and corrects it with ridge regression in log space, so
    it falls back to that baseline without training data. It trains only on gains fully observed by the forecast
    origin. ``actual_gain`` is the observed gain, where available; a ``holdout`` of 0 forecasts beyond the data.
    """
    features_df, metrics = materialize_with_metrics(
        _add_history_features(high_quality(repos), horizon), latest=F.max("batch_date")
    )
    origin_date = metrics["latest"] and metrics["latest"] - timedelta(days=holdout)

    is_training_row = F.col("actual_gain").isNotNull() & (
        F.col("batch_date") <= F.date_sub(F.lit(origin_date), horizon)
    )
    log_gain = _fit_log_gain(features_df.filter(is_training_row))
    return features_df.filter(F.col("batch_date") == origin_date).select(
        "repo_id",
        "stars",
        "actual_gain",
        F.expm1(F.greatest(log_gain, F.lit(0.0))).alias("predicted_gain"),
    )


def _add_history_features(repos: DataFrame, horizon: int) -> DataFrame:
    """Compute each listing's trailing growth-rate features and its star gain over the next ``horizon`` days."""
    epoch_day = F.unix_date("batch_date")
    repo_window = Window.partitionBy("repo_id").orderBy("day")
    short_window = repo_window.rangeBetween(-horizon, 0)
    long_window = repo_window.rangeBetween(-_LOOKBACK_HORIZONS * horizon, 0)

    def get_elapsed_days(window: Window) -> Column:
        return F.col("day") - F.first("day").over(window)

    def compute_growth_rate(window: Window) -> Column:
        stars_gained = F.greatest(
            F.col("stars") - F.first("stars").over(window), F.lit(0)
        )
        return stars_gained / F.greatest(get_elapsed_days(window), F.lit(1)) * horizon

    future_gain = F.first("stars").over(
        repo_window.rangeBetween(horizon, horizon)
    ) - F.col("stars")
    return repos.withColumn("day", epoch_day).select(
        "repo_id",
        "batch_date",
        "stars",
        compute_growth_rate(short_window).alias("recent_pace"),
        compute_growth_rate(long_window).alias("longer_pace"),
        get_elapsed_days(long_window).alias("days_seen"),
        F.when(future_gain < 0, 0).otherwise(future_gain).alias("actual_gain"),
    )


def _fit_log_gain(train_df: DataFrame) -> Column:
    """Fit the ridge model and return its log-gain expression over the columns of :func:`_add_history_features`."""
    log_rate = F.log1p("longer_pace")
    log_stars = F.log1p("stars")
    # A longer history shifts weight from a repository's star count to its own growth rate. Cold-start
    # repositories get separate coefficients, since they carry no information about the growth rate.
    history_weight = F.col("days_seen") / (F.col("days_seen") + 1)
    is_new = (F.col("days_seen") == 0).cast("double")
    prior_weight = 1 - history_weight - is_new
    features = [
        *(
            history_weight * feature
            for feature in (1, log_stars, log_rate, F.log1p("recent_pace") - log_rate)
        ),
        *(prior_weight * feature for feature in (1, log_stars, log_rate)),
        *(is_new * feature for feature in (1, log_stars)),
    ]
    num_features = len(features)
    regression_df = train_df.select(*features, F.log1p("actual_gain") - log_rate).toDF(
        *(f"x{i}" for i in range(num_features + 1))
    )
    moments_df = regression_df.selectExpr(
        *(
            f"coalesce(sum(x{i} * x{j}), 0D)"
            for i in range(num_features)
            for j in range(num_features + 1)
        )
    )
    moments = np.reshape(moments_df.first(), (num_features, num_features + 1))
    weights = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(num_features), moments[:, -1]
    )
    return sum(
        (
            feature * weight
            for feature, weight in zip(features, weights.tolist(), strict=True)
        ),
        log_rate,
    )
