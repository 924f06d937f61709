"""A streaming feed of player market tier changes, corrected for late-arriving data.

A late row can fall between any two earlier ones, so the full valuation history is retained. It is
stored in a table rather than in streaming state, where a player's history would have to fit in one
task. Replaying a batch is idempotent, because duplicate rows count as one observation.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squadlake.functions import metrics
from squadlake.incremental.merging import replace_keys
from squadlake.operators.lookup import join_lookup
from squadlake.operators.snapshots import get_player_observations
from squadlake.operators.timeline import lag
from squadlake.sources.keyed import KeyedTable
from squadlake.sources.tables import append_to_table
from squadlake.streaming.runner import Schedule
from squadlake.workspace import materialize_with_size, pin

INPUT_COLUMNS = ("player_id", "processed_at", "row_id", "transfer_value_eur")
_MICROSECONDS_PER_WEEK = 7 * 24 * 3_600_000_000


def maintain_tier_changes(
    snapshots: DataFrame, valuations_path: str, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Update ``table`` after every micro-batch. Use `read_changes` to read the feed."""
    return schedule.for_each_batch(
        snapshots, lambda batch_df: apply_batch(batch_df, valuations_path, table)
    )


def read_changes(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Read the stored tier changes, excluding each player's initial tier."""
    changes = table.read(spark).where(F.isnotnull("old_tier"))
    changed_at = F.col("processed_at").alias("changed_at")
    return changes.select(
        "player_id", changed_at, "old_tier", "new_tier", "transfer_value_eur"
    )


def apply_batch(
    batch_df: DataFrame, valuations_path: str, table: KeyedTable
) -> DataFrame:
    """Append the batch's valuations and recompute tier changes from each player's earliest new row.

    Before that row, the player's stored tier changes are used in place of the larger full history.
    """
    new_valuations = batch_df.select(
        *INPUT_COLUMNS, table.bucket("player_id").alias(table.bucket_column)
    )
    rebalanced_df = new_valuations.hint("rebalance", table.bucket_column)
    valuations = append_to_table(
        rebalanced_df, valuations_path, [table.bucket_column]
    ).rows
    affected_players = materialize_with_size(
        batch_df.groupBy("player_id").agg(F.min("processed_at").alias("since"))
    )
    needs_recompute = F.col("processed_at") >= F.col("since")
    recent_valuations = _filter_valuations_since(
        valuations, affected_players.rows, table
    ).select(*INPUT_COLUMNS)
    history = join_lookup(
        recent_valuations, affected_players, ["player_id"], "inner"
    ).where(needs_recompute)
    existing_changes = table.read(batch_df.sparkSession, recent_valuations.schema)
    if existing_changes is not None:
        history = history.union(
            join_lookup(
                existing_changes, affected_players, ["player_id"], "inner"
            ).where(~needs_recompute)
        )
    return replace_keys(
        table,
        affected_players.select("player_id"),
        find_tier_entries(pin(history.drop("since"))),
    )


def _filter_valuations_since(
    valuations: DataFrame, players: DataFrame, table: KeyedTable
) -> DataFrame:
    """Filter valuations to the players' buckets, from roughly each bucket's earliest ``since``.

    A literal timestamp predicate lets the scan skip older files. Buckets with a similar lookback
    share a scan, so a single late row causes older files to be read only for its own bucket.
    """
    bucket_cutoffs = players.groupBy(table.bucket("player_id")).agg(
        F.min(F.unix_micros("since"))
    )
    cutoff_by_bucket = dict(bucket_cutoffs.collect())
    latest_cutoff = max(cutoff_by_bucket.values(), default=0)
    buckets_by_lookback = defaultdict(list)
    for bucket, cutoff in cutoff_by_bucket.items():
        buckets_by_lookback[
            ((latest_cutoff - cutoff) // _MICROSECONDS_PER_WEEK).bit_length()
        ].append(bucket)
    recent_valuations = valuations.limit(0)
    for buckets in buckets_by_lookback.values():
        cutoff = F.timestamp_micros(F.lit(min(map(cutoff_by_bucket.get, buckets))))
        bucket_valuations = valuations.where(F.col(table.bucket_column).isin(buckets))
        recent_valuations = recent_valuations.union(
            bucket_valuations.where(F.col("processed_at") >= cutoff)
        )
    return recent_valuations


def find_tier_entries(snapshots: DataFrame) -> DataFrame:
    """Return each player's first positive valuation and every later one that changes their tier."""
    valuations = get_player_observations(snapshots, "transfer_value_eur").where(
        F.col("transfer_value_eur") > 0
    )
    with_tier = valuations.with_values(new_tier=metrics.market_tier())
    with_previous_tier = with_tier.with_columns(old_tier=lag("new_tier")).rows
    return with_previous_tier.where(~F.col("old_tier").eqNullSafe(F.col("new_tier")))
