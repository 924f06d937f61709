"""Exact quantiles computed from value counts, without collecting a group's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.operators.timeline import Timeline, running_sum, total_sum
from squadlake.workspace import materialize_with_size


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, **aggregations: Column
) -> Timeline:
    """Return one row per group and distinct ``value_col`` value, with any extra ``aggregations``.

    ``n`` counts the rows with that value, ``n_up_to`` is the inclusive cumulative count, and
    ``n_total`` is the group total. Null values get a row but are not counted.
    """
    counts = materialize_with_size(
        df.groupBy(*keys, value_col).agg(
            F.count(value_col).alias("n"),
            *(column.alias(name) for name, column in aggregations.items())
        )
    )
    timeline = Timeline.of(counts, keys, [value_col])
    return timeline.with_columns(n_up_to=running_sum("n"), n_total=total_sum("n"))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `cumulative_counts` to the smallest value with ``percent`` of rows at or below it."""
    return F.min(
        F.when(100 * F.col("n_up_to") >= percent * F.col("n_total"), F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Aggregate `cumulative_counts` to the middle value, or the mean of the two middle values."""
    upper_median = F.min(
        F.when(2 * F.col("n_up_to") > F.col("n_total"), F.col(value_col))
    )
    return percentile(value_col, 50) / 2 + upper_median / 2
