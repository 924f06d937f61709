"""Detects skewed (hot) keys that have too many rows for a single task.

The *slice size* is the target number of rows per task for a single key. Keys that exceed it are
detected by sampling. The sample only affects partitioning, never the results.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from squadlake import session
from squadlake.workspace import pin

# Caps the number of hot keys regardless of input size.
MAX_SLICES = 50_000
_SLICES_PER_PARTITION = 4
_PREFERRED_MAX_SLICE_ROWS = 2_000_000
_SAMPLES_PER_SLICE = 20
# If the row count is unknown, each task keeps this many rows, then samples at a decreasing rate.
_FULLY_SAMPLED_ROWS = 1024
_ROW_NUMBER_BITS = 33


class HotKeys(NamedTuple):
    """A predicate matching hot-key rows, and the number of slices those rows need."""

    matches: Column
    n_slices: int


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> HotKeys | None:
    """Return the keys that exceed the slice size, or None. Scans ``df`` at most once."""
    key_hash, sample_df = F.xxhash64(*keys), None
    if n_rows is None and keys:
        sample_df, n_rows = _sample_and_count(df.select(key_hash.alias("hash")))
    elif n_rows is None:
        n_rows = df.count()
    rows_per_slice = get_rows_per_slice(df.sparkSession, n_rows)
    if n_rows <= rows_per_slice:
        return None
    if not keys:
        return HotKeys(F.lit(True), math.ceil(n_rows / rows_per_slice))

    if sample_df is None:
        weight = max(1.0, rows_per_slice / _SAMPLES_PER_SLICE)
        sampled_keys_df = df.select(*keys).sample(fraction=1 / weight, seed=0)
        sample_df = sampled_keys_df.select(
            key_hash.alias("hash"), F.lit(weight).alias("weight")
        )
    slice_counts_df = sample_df.groupBy("hash").agg(
        (F.sum("weight") / rows_per_slice).alias("n_slices")
    )
    hot_key_slices = dict(slice_counts_df.where(F.col("n_slices") >= 1).collect())
    return (
        HotKeys(key_hash.isin(*hot_key_slices), math.ceil(sum(hot_key_slices.values())))
        if hot_key_slices
        else None
    )


def prune_hot_key_rows(
    df: DataFrame,
    keys: Sequence[str],
    prune_fn: Callable[[DataFrame], DataFrame],
    n_rows: int | None = None,
) -> DataFrame:
    """Apply ``prune_fn`` to hot-key rows only, before a shuffle with no map-side combine.

    Hot-key detection depends on the sample, so ``prune_fn`` must only drop rows that would be
    dropped after the shuffle anyway.
    """
    hot_keys = detect_hot_keys(df, keys, n_rows)
    if hot_keys is None:
        return df
    return df.where(~hot_keys.matches).unionByName(prune_fn(df.where(hot_keys.matches)))


def get_rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    """Return the slice size for a table with ``n_rows`` rows."""
    target_slices = max(
        _SLICES_PER_PARTITION * session.get_shuffle_partitions(spark),
        n_rows / _PREFERRED_MAX_SLICE_ROWS,
    )
    return max(
        session.get_min_slice_rows(spark),
        math.ceil(n_rows / min(target_slices, MAX_SLICES)),
    )


def _sample_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a sample in which each row represents ``weight`` input rows, and the exact row count.

    The sampling probability decreases with the row number within each task, so the input size is
    not needed up front and each task's sample grows only logarithmically with its input.
    """
    observation = Observation()
    row_number = F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
    weight = F.greatest(F.lit(1.0), row_number / _FULLY_SAMPLED_ROWS)
    weighted_df = df.observe(observation, F.count("*").alias("rows")).withColumn(
        "weight", weight
    )
    return (
        pin(weighted_df.where(F.rand(0) * F.col("weight") < 1)),
        observation.get["rows"],
    )
