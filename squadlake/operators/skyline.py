"""Computes the skyline (Pareto frontier) over three cost columns without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.operators.lookup import join_lookup
from squadlake.operators.timeline import Timeline, running_min
from squadlake.workspace import materialize_with_size


def pareto_frontier(
    df: DataFrame, keys: Sequence[str], x: str, y: str, z: str
) -> DataFrame:
    """Return the non-dominated rows within each ``keys`` group.

    A row is dominated if another is no higher in any cost and strictly lower in at least one.
    Costs must be non-null, and ``y`` must be a non-negative integer.

    Only the minimum ``z`` per (x, y) can qualify, which leaves few candidates. A sweep along ``x``
    with a running minimum handles two costs. To handle ``y``, the sweep runs once per bit: at the
    highest bit where two values differ, the smaller has a 0 and the larger a 1. So among candidates
    with the same higher bits, those with a 0 can dominate those with a 1. Bit -1 covers equal values.
    """
    candidates = materialize_with_size(df.groupBy(*keys, x, y).agg(F.min(z).alias(z)))
    n_bits = (candidates.rows.agg(F.max(y)).first()[0] or 0).bit_length()
    bit = F.col("_bit")
    exploded_df = candidates.rows.withColumn(
        "_bit", F.explode(F.lit(list(range(-1, n_bits))))
    )
    exploded_df = exploded_df.withColumn(
        "_bits_above", F.call_function("shiftright", F.col(y), bit + 1)
    )

    can_dominate = F.when(bit < 0, True).otherwise(F.getbit(y, bit) == 0)
    can_be_dominated = F.when(bit < 0, True).otherwise(F.getbit(y, bit) == 1)
    costs = F.struct(z, y, x)
    timeline = Timeline.of(
        exploded_df, [*keys, "_bit", "_bits_above"], [x, y]
    ).with_columns(_best=running_min(F.when(can_dominate, costs)))
    dominated_count = F.count_if(can_be_dominated & (F.col("_best") < costs)).alias(
        "_defeats"
    )
    frontier_df = (
        timeline.rows.groupBy(*keys, x, y, z)
        .agg(dominated_count)
        .where(F.col("_defeats") == 0)
    )
    return join_lookup(df, candidates.bounding(frontier_df), [*keys, x, y, z], "semi")
