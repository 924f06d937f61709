"""OLS regression of log market value on age, goals, assists and appearances per position group.

Spark aggregates each group into the sufficient statistics for the normal equations, so Python only
has to solve one 5x5 system per group.
"""

from fractions import Fraction
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from squadlake.models import features

TERMS = ("age", "age_squared", "goals", "assists", "appearances")
RESULTS = ("intercept", *(f"b_{term}" for term in TERMS), "r_squared")
_TERM_PAIRS = list(combinations_with_replacement(range(len(TERMS)), 2))


def fit_value_effects(snapshots: DataFrame, min_players: int = 30) -> DataFrame:
    """Fit log-value coefficients per group; null if the system is singular or value is constant."""
    players = features.get_valid_players(snapshots)
    players = players.withColumn("age_squared", F.col("age") * F.col("age"))
    terms = [F.col(term).cast("long") for term in TERMS]
    value = F.col("transfer_value_eur")
    # The terms are integers, so decimal sums are exact and singular systems are always detected.
    decimal_type = "decimal(28, 0)"
    moments = F.struct(
        F.count("*").alias("n"),
        F.array(*(F.sum(term.cast(decimal_type)) for term in terms)).alias("sums"),
        F.array(
            *(F.sum((terms[i] * terms[j]).cast(decimal_type)) for i, j in _TERM_PAIRS)
        ).alias("products"),
        F.array(*(F.covar_pop(term, "log_value") for term in terms)).alias(
            "covariances"
        ),
        F.avg("log_value").alias("mean"),
        F.when(F.min(value) < F.max(value), F.var_pop("log_value")).alias("variance"),
    )
    groups = players.groupBy("position_group").agg(moments.alias("moments"))
    solve_udf = F.arrow_udf(_solve_batch, ArrayType(DoubleType()))
    fitted = groups.where(F.col("moments.n") >= min_players).withColumn(
        "fit", solve_udf("moments")
    )
    return fitted.select(
        "position_group",
        F.col("moments.n").alias("n_players"),
        *(F.get("fit", index).alias(name) for index, name in enumerate(RESULTS)),
    )


def _solve_batch(groups: pa.Array) -> pa.Array:
    return pa.array(
        [_solve_normal_equations(**moments) for moments in groups.to_pylist()],
        pa.list_(pa.float64()),
    )


def _solve_normal_equations(
    n, sums, products, covariances, mean, variance
) -> list[float] | None:
    """Solve the centred normal equations by Gauss-Jordan elimination in rational arithmetic."""
    if not variance:
        return None
    term_means = [Fraction(total) / n for total in sums]
    matrix = [
        [Fraction(0)] * len(TERMS) + [Fraction(covariance)]
        for covariance in covariances
    ]
    for (i, j), product in zip(_TERM_PAIRS, products):
        matrix[i][j] = matrix[j][i] = (
            Fraction(product) / n - term_means[i] * term_means[j]
        )
    for i in range(len(TERMS)):
        # A covariance matrix needs no pivoting: a zero pivot means it is singular.
        if matrix[i][i] == 0:
            return None
        pivot_row = [entry / matrix[i][i] for entry in matrix[i]]
        matrix = [
            [entry - row[i] * pivot_entry for entry, pivot_entry in zip(row, pivot_row)]
            for row in matrix
        ]
        matrix[i] = pivot_row
    slopes = [row[-1] for row in matrix]
    intercept = Fraction(mean) - sum(
        slope * term_mean for slope, term_mean in zip(slopes, term_means)
    )
    explained_variance = sum(
        slope * Fraction(covariance) for slope, covariance in zip(slopes, covariances)
    )
    return [float(intercept), *map(float, slopes), float(explained_variance) / variance]
