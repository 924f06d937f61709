"""Select the latest rows per key, using partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.operators.lookup import join_lookup


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregations: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    ``aggregations`` are computed over all rows of the key and add or replace columns.
    """
    retained_cols = [name for name in rows.columns if name not in aggregations]
    value_cols = [name for name in retained_cols if name not in (*keys, *order_by)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_row"),
        *(aggregation.alias(name) for name, aggregation in aggregations.items()),
    )
    columns = (
        name if name in keys else F.col("_row")[name].alias(name)
        for name in retained_cols
    )
    return latest.select(*columns, *aggregations)


def latest_per_key_with_ties(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return all rows tied for the maximum ``order_col`` value of their key."""
    return join_lookup(
        rows,
        rows.groupBy(*keys).agg(F.max(order_col).alias(order_col)),
        [*keys, order_col],
        "semi",
    )
