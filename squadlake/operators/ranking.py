"""Ranks, row numbers and top-k, without moving a table or a large group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from squadlake import session
from squadlake.operators.lookup import join_lookup
from squadlake.operators.skew import detect_hot_keys
from squadlake.operators.timeline import Timeline, running_count
from squadlake.workspace import SizedFrame, materialize_with_size, pin

# Spark pads output file numbers to five digits; beyond that, file names no longer sort in order.
MAX_RANGES = 100_000


def dense_ranks(
    rows: DataFrame, order_col: str, name: str, partition_by: Sequence[str] = ()
) -> SizedFrame:
    """Build a lookup table from each ``order_col`` value to its dense rank (descending, nulls last)."""
    is_integer = isinstance(rows.schema[order_col].dataType, IntegralType)
    sort_keys = {
        "_is_null": F.isnull(order_col),
        "_falling": F.bitwise_not(order_col) if is_integer else -F.col(order_col),
    }
    distinct_values = materialize_with_size(
        rows.select(*partition_by, order_col).distinct().withColumns(sort_keys)
    )
    ranked = (
        Timeline.of(distinct_values, partition_by, list(sort_keys))
        .with_columns(_rank=running_count())
        .rows
    )
    return distinct_values.bounding(
        ranked.select(*partition_by, order_col, F.col("_rank").cast("int").alias(name))
    )


def with_dense_rank(
    rows: DataFrame, order_col: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the dense rank over the whole table, or within a few large groups.

    A dense rank depends only on the distinct values, so those are ranked and joined back. If they
    are few enough to broadcast, the input rows are never shuffled.
    """
    return join_lookup(
        rows,
        dense_ranks(rows, order_col, name, partition_by),
        [*partition_by, order_col],
    )


def with_group_rank(
    rows: DataFrame, order_col: str, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Add the same rank as `with_dense_rank` using a window, which is cheaper for many small groups."""
    rank = F.dense_rank().over(
        Window.partitionBy(*partition_by).orderBy(F.desc_nulls_last(order_col))
    )
    hot_keys = detect_hot_keys(rows, partition_by)
    if hot_keys is None:
        return rows.withColumn(name, rank)
    large_groups = with_dense_rank(
        rows.where(hot_keys.matches), order_col, name, partition_by
    )
    return (
        rows.where(~hot_keys.matches).withColumn(name, rank).unionByName(large_groups)
    )


def with_row_number(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number, ascending by ``order_by``. Partitions follow the same order.

    Each range partition numbers its rows locally, offset by the sizes of the preceding partitions.
    """
    if session.get_shuffle_partitions(rows.sparkSession) <= MAX_RANGES:
        sorted_rows = rows.orderBy(*order_by)
    else:
        sorted_rows = rows.repartitionByRange(
            MAX_RANGES, *order_by
        ).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed_rows = pin(sorted_rows.withColumns(position_cols))
    partition_stats = indexed_rows.groupBy("_range").agg(
        F.count("*").alias("n"), F.max("_id").alias("last_id")
    )
    last_row_number = F.sum("n").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_row_number - F.col("last_id")).alias("_offset")
    )
    rows_with_offsets = indexed_rows.join(F.broadcast(offsets), "_range")
    return rows_with_offsets.select(
        *rows.columns, (F.col("_id") + F.col("_offset")).alias(name)
    )


def top_rows(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, numbered in ``place``. Tasks emit at most ``k`` each."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_rows_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order_by``.

    Spark also applies the row number limit before the shuffle (for ``k`` up to 1,000), so each map
    task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") <= k).drop("_place")
    )
