"""Incremental Silver strategies: upsert players, replace squads, or append to a monthly history."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake import session
from squadlake.functions import dates
from squadlake.incremental.merging import merge_by_key
from squadlake.operators.columns import unique_column_name
from squadlake.operators.skew import prune_hot_key_rows
from squadlake.operators.snapshots import (
    RECENCY_ORDER,
    newest_per_player,
    get_latest_snapshots,
)
from squadlake.sources import filesystem
from squadlake.sources.keyed import KeyedTable
from squadlake.sources.tables import WriteResult, append_to_table, read_table
from squadlake.workspace import pin

_HISTORY_KEY_COLUMNS = ["month_start", "row_id"]
# Approximate in-memory size of a Silver row: eight bytes per column plus four short strings.
_ROW_BYTES = 200
# Rows loaded together compress well together, so IDs are assigned to files in contiguous blocks.
_ID_BLOCK_BITS = 10


def upsert_players(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Upsert each player's latest row, tracking when they were first seen in ``first_processed_at``."""

    def resolve_conflicts(rows: DataFrame) -> DataFrame:
        return newest_per_player(rows, first_processed_at=F.min("first_processed_at"))

    batch = batch.withColumn("first_processed_at", F.col("processed_at"))
    return merge_by_key(
        table,
        batch,
        "player_id",
        resolve_conflicts,
        [*RECENCY_ORDER, "first_processed_at"],
    )


def replace_squads(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Keep each team's latest snapshot, which may span batches. Players who left are removed."""

    def resolve_conflicts(rows: DataFrame) -> DataFrame:
        return get_latest_snapshots(rows).distinct()

    return merge_by_key(table, batch, "team_id", resolve_conflicts, RECENCY_ORDER)


def append_to_history(batch: DataFrame, path: str) -> WriteResult:
    """Append rows not yet in the history table, partitioned by the month of ``processed_at``.

    Only the batch's partitions are scanned, and only those with new rows get a new file. If the
    job fails midway, rerunning the same batch completes it.

    New rows are identified by ID only. Full rows are shuffled once, and only for partitions with
    new rows, so replaying a batch shuffles no full rows.
    """
    with_month_df = batch.withColumn("month_start", dates.utc_month("processed_at"))
    pruned_df = prune_hot_key_rows(
        with_month_df, ["row_id"], lambda df: df.dropDuplicates(_HISTORY_KEY_COLUMNS)
    )
    duplicate_ids = pin(_find_duplicate_ids(pruned_df, path))
    return append_to_table(
        _deduplicate_new_rows(pruned_df, duplicate_ids), path, ["month_start"]
    )


def _find_duplicate_ids(rows: DataFrame, path: str) -> DataFrame:
    """Return month_start and row_id of rows whose ID is already stored or occurs in an earlier month."""
    spark = rows.sparkSession
    ids = rows.select(*_HISTORY_KEY_COLUMNS, F.lit(True).alias("is_delivered"))
    if filesystem.exists(spark, path):
        batch_bounds = rows.agg(
            F.collect_set("month_start"), F.min("row_id"), F.max("row_id")
        )
        months, min_id, max_id = batch_bounds.first()
        in_batch_range = F.col("month_start").isin(months) & F.col("row_id").between(
            min_id, max_id
        )
        existing_df = read_table(spark, path, rows.schema).where(in_batch_range)
        ids = ids.unionByName(existing_df.select("row_id"), allowMissingColumns=True)
    existing_first_order = [F.asc_nulls_first("is_delivered"), "month_start"]
    rank = F.rank().over(Window.partitionBy("row_id").orderBy(*existing_first_order))
    return (
        ids.withColumn("rank", rank)
        .where(F.col("rank") > 1)
        .select(*_HISTORY_KEY_COLUMNS)
    )


def _deduplicate_new_rows(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """Deduplicate rows and drop keys in ``taken``, reusing the shuffle that assigns output files.

    An anti join would add a shuffle, so the ``taken`` keys are unioned in and ranked first instead.
    """
    is_data_col, file_id_col, row_number_col = (
        unique_column_name(name, rows) for name in ("_is_row", "_file", "_place")
    )
    combined_df = rows.withColumn(is_data_col, F.lit(True)).unionByName(
        taken, allowMissingColumns=True
    )
    partitioned_df = _repartition_by_output_file(
        combined_df, file_id_col, _estimate_files_per_month(rows, taken)
    )
    dedup_window = Window.partitionBy(*_HISTORY_KEY_COLUMNS, file_id_col).orderBy(
        F.asc_nulls_first(is_data_col)
    )
    ranked_df = partitioned_df.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    )
    return ranked_df.where((F.col(row_number_col) == 1) & F.col(is_data_col)).drop(
        is_data_col, file_id_col, row_number_col
    )


def _estimate_files_per_month(
    rows: DataFrame, taken: DataFrame
) -> dict[date | None, int]:
    """Estimate the output file count for each month with new rows, from its incoming row count."""
    row_counts = dict(rows.groupBy("month_start").count().collect())
    duplicate_counts = dict(taken.groupBy("month_start").count().collect())
    rows_per_file = session.get_max_partition_bytes(rows.sparkSession) / _ROW_BYTES
    months_with_new_rows = (
        month for month, n in row_counts.items() if n > duplicate_counts.get(month, 0)
    )
    return {
        month: math.ceil(row_counts[month] / rows_per_file)
        for month in months_with_new_rows
    }


def _repartition_by_output_file(
    rows: DataFrame, name: str, n_files: dict[date | None, int]
) -> DataFrame:
    """Filter to the months in ``n_files`` and repartition by output file ID, added as column ``name``."""
    month = F.col("month_start")
    block_hash = F.hash(F.shiftright("row_id", _ID_BLOCK_BITS))
    file_id_exprs, total_files = [], 0
    for month_start, n in n_files.items():
        file_id_exprs.append(
            F.when(month.eqNullSafe(month_start), total_files + F.pmod(block_hash, n))
        )
        total_files += n
    filtered_df = rows.where(
        month.isin(*n_files) | (month.isNull() & F.lit(None in n_files))
    )
    return filtered_df.withColumn(
        name, F.coalesce(*file_id_exprs, F.lit(0))
    ).repartitionById(max(total_files, 1), name)
