"""Key-based merges of a batch into a stored table, at a cost that scales with the batch size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from squadlake.operators.lookup import join_lookup
from squadlake.sources.keyed import KeyedTable
from squadlake.workspace import SizedFrame, materialize_with_size, pin

ConflictResolver = Callable[[DataFrame], DataFrame]


def merge_by_key(
    table: KeyedTable,
    batch: DataFrame,
    key: str,
    resolve_conflicts: ConflictResolver,
    comparison_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge the batch by key, using ``resolve_conflicts`` to choose rows, and return the table.

    Only buckets containing the batch's keys are read, and only those with a change in
    ``comparison_columns`` are rewritten.
    """
    observation = Observation()
    keys_df = batch.select(key).distinct()
    batch_keys = materialize_with_size(
        keys_df.observe(observation, F.collect_set(table.bucket(key)).alias("buckets"))
    )
    buckets = observation.get["buckets"] if batch_keys.n_rows else []
    existing_df = table.read(batch.sparkSession, batch.schema, buckets)
    merged_df = (
        resolve_conflicts(batch)
        if existing_df is None
        else merge_batch(existing_df, batch, batch_keys, resolve_conflicts)
    )
    return table.update(merged_df, key, buckets, comparison_columns)


def merge_batch(
    existing_df: DataFrame,
    batch: DataFrame,
    batch_keys: SizedFrame,
    resolve_conflicts: ConflictResolver,
) -> DataFrame:
    """Return all merged rows. If ``batch_keys`` can be broadcast, only matching rows are shuffled."""
    if not batch_keys.fits_broadcast:
        return pin(resolve_conflicts(existing_df.unionByName(batch)))
    join_keys = batch_keys.rows.columns
    affected_df = join_lookup(existing_df, batch_keys, join_keys, "semi").unionByName(
        batch
    )
    return join_lookup(existing_df, batch_keys, join_keys, "anti").unionByName(
        pin(resolve_conflicts(affected_df))
    )


def replace_keys(table: KeyedTable, keys: SizedFrame, df: DataFrame) -> DataFrame:
    """Replace all existing rows for ``keys`` with ``df`` and return the updated table."""
    (key,) = keys.rows.columns
    buckets = keys.rows.agg(F.collect_set(table.bucket(key))).first()[0]
    existing_df = table.read(df.sparkSession, df.schema, buckets)
    if existing_df is not None:
        df = join_lookup(existing_df, keys, [key], "anti").unionByName(pin(df))
    return table.update(df, key, buckets)
