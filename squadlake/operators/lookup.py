"""Skew-aware joins against lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.operators.columns import unique_column_name
from squadlake.operators.skew import detect_hot_keys
from squadlake.workspace import SizedFrame, materialize_with_size

# Broadcast limit for hot-key lookup rows. Above it, fall back to Spark's own skew join handling.
_MAX_HOT_BYTES = 64 * 1024 * 1024


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one or a few rows per key, using null-safe equality.

    The lookup table is broadcast if its measured size allows. Otherwise a shuffle join is used,
    except for the hot keys of ``df``, whose lookup rows are broadcast to avoid skewed partitions.
    If ``df`` is expensive to compute, pass a cheaper DataFrame as ``skewed_like`` for hot key
    detection. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    if isinstance(lookup, DataFrame):
        lookup = materialize_with_size(lookup)
    if lookup.fits_broadcast:
        return null_safe_join(df, F.broadcast(lookup.rows), keys, how)
    # Force a sort-merge join, since Spark may underestimate the table size and broadcast it.
    merge_lookup = lookup.rows.hint("merge")
    hot_keys = detect_hot_keys(df if skewed_like is None else skewed_like, keys)
    if hot_keys is None:
        return null_safe_join(df, merge_lookup, keys, how)
    # Hot keys are matched by hash, so the join keys must have the same types on both sides.
    key_casts = {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    hot_lookup = materialize_with_size(
        lookup.rows.withColumns(key_casts).where(hot_keys.matches)
    )
    if hot_lookup.n_bytes > _MAX_HOT_BYTES:
        return null_safe_join(df, merge_lookup, keys, how)
    hot_rows = null_safe_join(
        df.where(hot_keys.matches), F.broadcast(hot_lookup.rows), keys, how
    )
    return null_safe_join(
        df.where(~hot_keys.matches), merge_lookup, keys, how
    ).unionByName(hot_rows)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's key columns."""
    aliases = {key: unique_column_name(f"_right_{key}", left, right) for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
