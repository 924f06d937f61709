"""Splits a corpus into equal-sized shards, stratified by source.

Rows within each source are shuffled by a seeded hash and ranked. Dividing the rank by the source's
row count spreads them evenly over [0, 1). Sorting all rows by that fraction interleaves sources, so
any contiguous range, such as a shard or a training batch, has the corpus's source proportions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.frames import Numbered, digest, uniform, with_offset
from squadlake.workspace import pin_as_table


def with_shard(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    source_col: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's position in its shard (consecutive from 0).

    Shard row counts differ by at most one. Assignment depends on the seed, the source and the
    ``identity`` columns, not on partitioning. Null is treated as its own source. Duplicate rows are
    distributed like distinct ones. Only narrow key columns are ranked, and no source has to be
    ranked in a single task.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    numbered = Numbered.of(docs)
    stratum = F.coalesce(digest(F.col(source_col).cast("string")), F.lit(b""))
    keys = numbered.narrow(stratum=stratum, identity=F.xxhash64(stratum, *identity))

    duplicate_ranks = _rank_within_group(
        keys.withColumn("place", uniform(seed, "row")), "identity", ["row"]
    )
    shuffled = duplicate_ranks.select(
        "row", "stratum", "identity", uniform(seed, "identity", "offset").alias("place")
    )
    source_ranks = _rank_within_group(
        pin_as_table(shuffled), "stratum", ["identity", "row"]
    )
    # Add per-source jitter so that small sources don't all cluster in the middle of the order.
    fraction = (F.col("offset") + uniform(seed, "stratum")) / F.col("total")
    positions = source_ranks.select(
        "row", "stratum", fraction.alias("place"), F.lit(0).alias("corpus")
    )
    global_ranks = _rank_within_group(pin_as_table(positions), "corpus", ["stratum"])

    sharded = global_ranks.withColumn(
        "shard", F.expr(f"int(offset * {n_shards} div total)")
    )
    shard_start = F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    slots = sharded.select(
        "row", "shard", (F.col("offset") - shard_start).alias("slot")
    )
    return numbered.joined(slots)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _rank_within_group(
    df: DataFrame, group_col: str, tiebreak_cols: Sequence[str]
) -> DataFrame:
    return with_offset(df, group_col, "place", tiebreak_cols, F.lit(1))
