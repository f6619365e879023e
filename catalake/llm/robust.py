"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) refits the mean and covariance on the rows closest
to the previous fit, which lowers the determinant. Each step is a single pass over the data: moments are pre-aggregated
by group and narrow distance band before the shuffle, then the closest bands are selected, with a fractional weight on
the last one. This reduces a group of any size to a few hundred rows, and only a few scalars are collected.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalake.operators.combine import lookup_join
from catalake.operators.ordering import sum_before
from catalake.sources.scratch import materialize, materialize_with_metrics, release

# Bands of squared distance are about 3% wide.
BANDS_PER_LOG = 32
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def fit_mcd(
    vectors: DataFrame,
    std_floors: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate the ``center`` and ``precision`` (inverse covariance) of the ``vector`` column for each ``group``.

    The fit uses the most concentrated ``support`` fraction of each group's rows. It is initialised from the group's
    medians and quartiles, and converges when no group's log determinant decreases by more than ``tolerance``.

    The fit is regularised in two ways. ``std_floors`` holds one standard deviation per dimension, whose square is added
    to the covariance diagonal so that a mostly constant dimension still has nonzero variance. Estimates are also shrunk
    towards a prior built from the global medians and quartiles, weighted as the minimum number of rows needed to
    estimate a covariance, so that an outlier cannot dominate a very small group.
    """
    num_dims = len(std_floors)
    ridge_matrix = _diagonal_matrix([F.lit(std**2) for std in std_floors])
    quartiles = F.array(
        *(
            F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 1000)
            for i in range(num_dims)
        )
    )
    global_quartiles = [
        values or [0.0] * 3 for values in vectors.agg(quartiles).first()[0]
    ]
    global_center, global_covariance = _estimate_from_quartiles(
        F.lit(global_quartiles), num_dims
    )
    group_weight = F.col("members") / (F.col("members") + num_dims + 1)

    def shrink(estimate: Column, prior: Column, scale: float = 1.0) -> Column:
        return F.zip_with(
            estimate,
            prior,
            lambda a, b: group_weight * scale * a + (1 - group_weight) * b,
        )

    def build_model(estimates: DataFrame, scale: float = 1.0) -> DataFrame:
        shrunk = F.zip_with(
            "covariance",
            global_covariance,
            lambda estimate, prior: shrink(estimate, prior, scale),
        )
        regularised = F.zip_with(
            shrunk,
            ridge_matrix,
            lambda row, ridge: F.zip_with(row, ridge, lambda a, b: a + b),
        )
        center = shrink(F.col("mean"), global_center).alias("center")
        return estimates.select(
            "group",
            "members",
            "record",
            "mean",
            "covariance",
            center,
            _invert_matrix(regularised),
        )

    medians, iqr_covariance = _estimate_from_quartiles(F.col("quartiles"), num_dims)
    group_stats = vectors.groupBy("group").agg(
        F.count("*").alias("members"), quartiles.alias("quartiles")
    )
    model = materialize(
        build_model(
            group_stats.withColumns(
                {
                    "mean": medians,
                    "covariance": iqr_covariance,
                    "record": F.lit(math.inf),
                }
            )
        )
    )
    gain = math.inf
    while gain is not None and gain > tolerance:
        previous_model = model
        model, metrics = materialize_with_metrics(
            build_model(
                _run_concentration_step(vectors, previous_model, num_dims, support)
            )
            .withColumn("gain", F.col("record") - F.col("log_determinant"))
            .withColumn("record", F.least("record", "log_determinant")),
            gain=F.max("gain"),
        )
        gain = metrics["gain"]
        release(previous_model)

    # Consistency correction: trimming a normal distribution underestimates its covariance by a known factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, num_dims), num_dims + 2
    )
    final_model = materialize(build_model(model, consistency_factor))
    release(model)
    return final_model.select("group", "center", "precision")


def squared_mahalanobis_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``center`` under ``precision``."""
    delta = [f"(vector[{i}] - center[{i}])" for i in range(num_dims)]
    terms = (
        f"{1 if i == j else 2} * precision[{i}][{j}] * {delta[i]} * {delta[j]}"
        for i, j in _upper_triangle_indices(num_dims)
    )
    return F.expr(f"greatest({' + '.join(terms)}, 0D)")


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    term_indices = range(200 + int(value))
    return math.fsum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in term_indices
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _estimate_from_quartiles(quartiles: Column, num_dims: int) -> tuple[Column, Column]:
    """Estimate a center and a diagonal covariance from the three quartiles of each dimension."""
    variances = [
        F.pow((quartiles[i][2] - quartiles[i][0]) / NORMAL_IQR, 2)
        for i in range(num_dims)
    ]
    return F.transform(quartiles, lambda values: values[1]), _diagonal_matrix(variances)


def _run_concentration_step(
    vectors: DataFrame, model: DataFrame, num_dims: int, support: float
) -> DataFrame:
    """Compute each group's ``mean`` and ``covariance`` from the ``support`` fraction of rows closest to ``model``."""
    moments = {f"m{i}": f"vector[{i}]" for i in range(num_dims)}
    moments |= {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _upper_triangle_indices(num_dims)
    }
    group_columns = ("group", "members", "record")
    bands = (
        lookup_join(vectors, model, ["group"])
        .groupBy(
            *group_columns,
            F.floor(
                F.log1p(squared_mahalanobis_distance(num_dims)) * BANDS_PER_LOG
            ).alias("band"),
        )
        .agg(
            F.count("*").alias("rows"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()),
        )
    )
    rows_needed = F.col("members") * support - sum_before(
        "rows", Window.partitionBy("group").orderBy("band")
    )
    covariance_rows = (
        "array("
        + ", ".join(f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}" for j in range(num_dims))
        + ")"
        for i in range(num_dims)
    )
    return (
        bands.withColumn("taken", F.least(rows_needed / F.col("rows"), F.lit(1.0)))
        .filter(F.col("taken") > 0)
        .groupBy(*group_columns)
        .agg(
            *(
                F.expr(f"sum(taken * {name}) / sum(taken * rows) AS {name}")
                for name in moments
            )
        )
        .withColumn("mean", F.array(*(f"m{i}" for i in range(num_dims))))
        .withColumn("covariance", F.expr(f"array({', '.join(covariance_rows)})"))
    )


def _upper_triangle_indices(num_dims: int) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(num_dims), 2))


def _diagonal_matrix(values: list[Column]) -> Column:
    zero = F.lit(0.0)
    return F.array(
        *(
            F.array(*[zero] * i, value, *[zero] * (len(values) - i - 1))
            for i, value in enumerate(values)
        )
    )


def _invert_matrix(matrix: Column) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination, returning ``precision`` and ``log_determinant``."""

    def apply_pivot(acc: Column, k: Column) -> Column:
        rows = acc["precision"]
        pivot = rows[k][k]

        def update_entry(value: Column, i: Column, j: Column) -> Column:
            pivot_row_value = F.when(j == k, 1.0).otherwise(value) / pivot
            other_row_value = F.when(j == k, -value / pivot).otherwise(
                value - rows[i][k] * rows[k][j] / pivot
            )
            return F.when(i == k, pivot_row_value).otherwise(other_row_value)

        updated_rows = F.transform(
            rows,
            lambda row, i: F.transform(row, lambda value, j: update_entry(value, i, j)),
        )
        log_determinant = acc["log_determinant"] + F.log(pivot)
        return F.struct(
            updated_rows.alias("precision"), log_determinant.alias("log_determinant")
        )

    initial_state = F.struct(
        matrix.alias("precision"), F.lit(0.0).alias("log_determinant")
    )
    return F.inline(
        F.array(
            F.aggregate(
                F.sequence(F.lit(0), F.size(matrix) - 1), initial_state, apply_pivot
            )
        )
    )
