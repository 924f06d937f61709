"""Exact and approximate column statistics for the Silver history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from squadlake.functions import dates

PERCENTILES = (10, 25, 50, 75, 90, 99)
# 2**14 registers per HyperLogLog sketch give a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and mean of each column.

    For string columns, min, max and mean refer to the string length.
    """
    unpivoted = df.select(F.inline(F.array(*map(_to_typed_value, df.schema))))
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    frequency = F.col("count")
    numeric_value = F.coalesce(
        F.col("whole").cast("double"), "fractional", F.length("text").cast("double")
    )
    return value_counts.groupBy("column_name").agg(
        F.sum(frequency).alias("n_rows"),
        F.sum(F.when(numeric_value.isNull(), frequency).otherwise(0)).alias("n_null"),
        F.count(numeric_value).alias("n_distinct"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        (
            F.sum(numeric_value * frequency)
            / F.sum(F.when(numeric_value.isNotNull(), frequency))
        ).alias("mean_value"),
    )


def estimate_distinct_players(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct players by month and position group, by each separately, and overall.

    Builds one HyperLogLog sketch per month and group, then merges the sketches for the totals.
    """
    month, group = "month_start", "position_group"
    sketches = snapshots.groupBy(
        dates.utc_month("processed_at").alias(month), group
    ).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("player_id", _SKETCH_BITS).alias("sketch"),
    )
    measures = [
        F.zeroifnull(F.sum("n")).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_players"),
    ]
    grain = F.get(F.lit(["month_group", "month", "group"]), F.grouping_id().cast("int"))
    subtotals = sketches.groupingSets([[month, group], [month], [group]], month, group)
    subtotals = subtotals.agg(grain.alias("grain"), *measures)
    grand_total = sketches.agg(F.lit("all").alias("grain"), *measures)
    estimates = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return estimates.select("grain", month, group, "n_rows", "n_players")


def estimate_value_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the known (positive) market values in each position group."""
    probabilities = [percentile / 100 for percentile in percentiles]
    known_values = snapshots.where(F.col("transfer_value_eur") > 0)
    group_quantiles = known_values.groupBy("position_group").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx(
            "transfer_value_eur", probabilities, _PERCENTILE_ACCURACY
        ).alias("values"),
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    )
    exploded = group_quantiles.select("*", percentile_entries.alias("pct", "value_eur"))
    return exploded.select("position_group", "pct", "n_values", "value_eur")


def _to_typed_value(field: StructField) -> Column:
    """Wrap a column in a struct with one field per type category, so 64-bit IDs keep full precision."""
    if isinstance(field.dataType, IntegralType):
        field_category = "whole"
    else:
        field_category = (
            "fractional" if isinstance(field.dataType, NumericType) else "text"
        )
    typed_columns = (
        (F.col(field.name) if category == field_category else F.lit(None))
        .cast(data_type)
        .alias(category)
        for category, data_type in {
            "whole": "long",
            "fractional": "double",
            "text": "string",
        }.items()
    )
    return F.struct(F.lit(field.name).alias("column_name"), *typed_columns)
