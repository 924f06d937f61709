"""Queries that replay a data directory's Silver history through the incremental jobs in batches."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake import schemas
from squadlake.incremental import gold, silver, star
from squadlake.sources import catalog, datasets
from squadlake.sources.keyed import KeyedTable
from squadlake.workspace import new_scratch_path, pin

CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
LATE_AFTER = timedelta(hours=24)


def silver_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert each batch into a table with one current row per player."""
    table = KeyedTable(new_scratch_path(spark, "players"))
    for batch in _deliveries(datasets.player_snapshots(spark, data_dir), cutoff):
        players = silver.upsert_players(table, batch)
    return players.select(
        *schemas.PLAYER.names, "team_id", "row_id", "processed_at", "first_processed_at"
    )


def squad_replace_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Merge each batch into a table with the latest squad per team."""
    table = KeyedTable(new_scratch_path(spark, "squads"))
    for batch in _deliveries(datasets.player_snapshots(spark, data_dir), cutoff):
        squads = silver.replace_squads(table, batch)
    return squads


def silver_late_backfill(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    backfill_start: datetime = datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the history up to ``cutoff``, apply an overlapping backfill, and return monthly counts.

    The backfill is applied twice to simulate a retry.
    """
    snapshots = datasets.player_snapshots(spark, data_dir)
    path = new_scratch_path(spark, "history")
    initial_load = silver.append_to_history(
        snapshots.where(F.col("loaded_at") < cutoff), path
    )
    counts_before = pin(
        initial_load.rows.groupBy("month_start").agg(F.count("*").alias("n_before"))
    )
    backfill_df = snapshots.where(F.col("loaded_at") >= backfill_start)
    silver.append_to_history(backfill_df, path)
    history = silver.append_to_history(backfill_df, path).rows
    counts_after = history.groupBy("month_start").agg(
        F.count("*").alias("n_rows"), F.count_distinct("player_id").alias("n_players")
    )
    n_before = F.zeroifnull("n_before")
    return counts_after.join(counts_before, "month_start", "left").select(
        "month_start",
        n_before.alias("n_before"),
        (F.col("n_rows") - n_before).alias("n_added"),
        "n_rows",
        "n_players",
    )


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the Gold changes, including rank changes, caused by rows loaded since ``cutoff``."""
    snapshots = datasets.player_snapshots(spark, data_dir)
    table = KeyedTable(new_scratch_path(spark, "gold"))
    old_df = pin(gold.refresh(table, snapshots.where(F.col("loaded_at") < cutoff)))
    new_df = gold.refresh(table, snapshots.where(F.col("loaded_at") >= cutoff))
    return gold.diff_versions(old_df, new_df)


def bi_star_schema(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Publish the star schema up to ``cutoff``, republish it in full, and query it with SQL."""
    snapshots = datasets.player_snapshots(spark, data_dir)
    teams = datasets.teams(spark, data_dir)
    root = new_scratch_path(spark, "star")
    database = catalog.create_scratch_database(spark, "star")
    star.publish_star_schema(
        snapshots.where(F.col("loaded_at") < cutoff), teams, root, database
    )
    return star.labelled_facts(
        spark, star.publish_star_schema(snapshots, teams, root, database)
    )


def _deliveries(snapshots: DataFrame, cutoff: datetime) -> list[DataFrame]:
    """Split snapshots into batches: on-time before ``cutoff``, remaining on-time, and late-arriving.

    The last batch is repeated to simulate a retry.
    """
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("processed_at")
    is_late = delay_micros > LATE_AFTER // timedelta(microseconds=1)
    is_before_cutoff = F.col("processed_at") < cutoff
    batch_filters = [
        ~is_late & is_before_cutoff,
        ~is_late & ~is_before_cutoff,
        is_late,
        is_late,
    ]
    return [snapshots.where(condition).drop("loaded_at") for condition in batch_filters]
