"""Incremental refresh of Gold (one row per player) without rescanning the Silver history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake import schemas
from squadlake.incremental.merging import merge_batch
from squadlake.operators.snapshots import RECENCY_ORDER, newest_per_player
from squadlake.plans.gold import to_gold
from squadlake.sources.keyed import KeyedTable
from squadlake.workspace import materialize_with_size, pin

_PASSTHROUGH_COLUMNS = ("team_id", "row_id")
_TRACKED_COLUMNS = ("team_id", "goals", "assists", "appearances", "transfer_value_eur")


def refresh(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Upsert new Silver rows and rerank all players, since one new score can shift every rank.

    Only buckets containing a changed player or rank are rewritten.
    """
    incoming_df = batch.select(*_PASSTHROUGH_COLUMNS, *schemas.SILVER.names)
    existing_df = table.read(batch.sparkSession, incoming_df.schema)
    if existing_df is None:
        players = pin(newest_per_player(incoming_df))
    else:
        batch_keys = materialize_with_size(incoming_df.select("player_id").distinct())
        players = merge_batch(existing_df, incoming_df, batch_keys, newest_per_player)
    comparison_columns = [*RECENCY_ORDER, "performance_rank"]
    return table.update(
        to_gold(players, _PASSTHROUGH_COLUMNS), "player_id", compared=comparison_columns
    )


def diff_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the players that were inserted, updated or only reranked between two versions."""

    def select_state(gold_df: DataFrame, alias: str) -> DataFrame:
        tracked = F.struct(*_TRACKED_COLUMNS).alias("tracked")
        return gold_df.select(
            "player_id",
            F.struct(tracked, "performance_score", "performance_rank").alias(alias),
        )

    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.col("old.tracked") != F.col("new.tracked"), "update")
        .when(F.col("old.performance_rank") != F.col("new.performance_rank"), "rerank")
    )
    joined_df = select_state(new_df, "new").join(
        select_state(old_df, "old"), "player_id", "left"
    )
    return joined_df.select(
        "player_id",
        change_type.alias("change_type"),
        F.col("old.performance_score").alias("old_score"),
        F.col("old.performance_rank").alias("old_rank"),
        "new.performance_score",
        "new.performance_rank",
    ).where(F.isnotnull("change_type"))
