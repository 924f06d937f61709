"""Streaming Bronze, Silver and Gold jobs, built from the same transformations as the batch jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from squadlake import session
from squadlake.incremental import gold
from squadlake.incremental.merging import merge_by_key
from squadlake.operators.snapshots import RECENCY_ORDER, newest_per_player
from squadlake.plans import bronze, reports, silver
from squadlake.sources.keyed import KeyedTable
from squadlake.sources.landing import SMALL_FILE_SETTINGS
from squadlake.streaming.runner import Schedule
from squadlake.workspace import pin

SUMMARY_INPUTS = (
    "player_id",
    *RECENCY_ORDER,
    "position_group",
    "goals",
    "assists",
    "transfer_value_eur",
)


def append_bronze(files: DataFrame, path: str, schedule: Schedule) -> StreamingQuery:
    """Append new files from `landing.stream_files` to Bronze, including corrupt or invalid ones."""
    with session.overridden(files.sparkSession, SMALL_FILE_SETTINGS):
        return schedule.append_to(
            bronze.to_bronze(bronze.drop_blank_texts(files)), path
        )


def append_silver(
    docs: DataFrame, path: str, schedule: Schedule, carry: Sequence[str] = ()
) -> StreamingQuery:
    """Append the valid members of each new Bronze document to Silver, with the batch timestamp."""
    return schedule.append_to(silver.silver_rows(docs, carry, places=True), path)


def maintain_gold(
    snapshots: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain one ranked row per player in Gold. An older row never overwrites a newer one."""
    return schedule.for_each_batch(
        snapshots, lambda batch_df: gold.refresh(table, batch_df)
    )


def maintain_group_summary(
    snapshots: DataFrame, players: KeyedTable, summary: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Upsert each micro-batch into ``players`` and refresh the position group summary.

    The summary is fully recomputed from that table, so replaying a batch is idempotent and no
    rounding error accumulates from incremental additions and subtractions.
    """

    def process_batch(batch_df: DataFrame) -> None:
        updates = batch_df.select(*SUMMARY_INPUTS)
        current_players = merge_by_key(
            players, updates, "player_id", newest_per_player, RECENCY_ORDER
        )
        summary.update(
            pin(reports.summarise(current_players, "position_group")), "position_group"
        )

    return schedule.for_each_batch(snapshots, process_batch)
