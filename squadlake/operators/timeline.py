"""Ordered window functions that stay parallel on skewed data.

A standard window processes each key in a single task. A `Timeline` range-partitions hot-key rows
into consecutive slices and evaluates the window within each slice. Cross-slice state (such as the
previous value or running total) comes from one summary row per slice. With no hot keys, it falls
back to a standard window.

    Timeline.of(df, ["player_id"], ["processed_at"]).with_columns(prev_goals=lag("goals")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squadlake.operators.latest import latest_per_key
from squadlake.operators.lookup import null_safe_join
from squadlake.operators.skew import HotKeys, detect_hot_keys
from squadlake.workspace import SizedFrame, pin

_SLICE_COLUMN = "_slice"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated in two phases: within each slice, then across slice summaries."""

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(column: Column | str) -> SlicedWindowFunction:
    """Return ``column`` from the previous row with the same key."""
    return _offset_function(column, F.lag, F.max_by)


def lead(column: Column | str) -> SlicedWindowFunction:
    """Return ``column`` from the next row with the same key."""
    return _offset_function(column, F.lead, F.min_by)


def running_sum(column: Column | str) -> SlicedWindowFunction:
    """Return the sum of ``column`` up to and including the current row, ignoring nulls."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(column).over(window.rowsBetween(_START, 0)),
        summary=lambda sort_key: F.sum(column),
        across=lambda slice_sums, window: F.sum(slice_sums).over(
            window.rowsBetween(_START, -1)
        ),
        combine=lambda local_sum, prefix_sum: F.coalesce(
            local_sum + prefix_sum, local_sum, prefix_sum
        ),
    )


def running_count() -> SlicedWindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_min(column: Column | str) -> SlicedWindowFunction:
    """Return the minimum of ``column`` up to and including the current row, ignoring nulls."""
    return SlicedWindowFunction(
        inside=lambda window: F.min(column).over(window.rowsBetween(_START, 0)),
        summary=lambda sort_key: F.min(column),
        across=lambda slice_mins, window: F.min(slice_mins).over(
            window.rowsBetween(_START, -1)
        ),
        combine=F.least,
    )


def total_sum(column: Column | str) -> SlicedWindowFunction:
    """Return the sum of ``column`` over all rows with the same key."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(column).over(window.rowsBetween(_START, _END)),
        summary=lambda sort_key: F.sum(column),
        across=lambda slice_sums, window: F.sum(slice_sums).over(
            window.rowsBetween(_START, _END)
        ),
        combine=lambda local_sum, key_total: F.coalesce(key_total, local_sum),
    )


def _offset_function(
    column: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish a null value from having no adjacent row in the slice.
    wrapped = F.named_struct(F.lit("value"), column)
    return SlicedWindowFunction(
        inside=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        combine=lambda local_value, boundary_value: F.coalesce(
            local_value, boundary_value
        )["value"],
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first)."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame | SizedFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> Timeline:
        """Build a timeline, sampling ``df`` to detect and split hot keys.

        If ``keys`` is empty, all rows form one sequence. If ``newest_by`` is set, rows are
        deduplicated on ``keys`` and ``order_by``, keeping the one with the greatest ``newest_by``.
        """
        df, n_rows = (df.rows, df.n_rows) if isinstance(df, SizedFrame) else (df, None)
        hot_keys = detect_hot_keys(df, keys, n_rows)
        if hot_keys:
            sliced_df = _assign_hot_key_slices(
                df, hot_keys, [*keys, *order_by], newest_by
            )
            df = df.where(~hot_keys.matches).unionByName(
                sliced_df, allowMissingColumns=True
            )
        if newest_by:
            # Deduplication and the window functions share a single shuffle.
            slice_keys = [*keys, _SLICE_COLUMN] if hot_keys else keys
            df = latest_per_key(
                df.repartition(*slice_keys), [*slice_keys, *order_by], newest_by
            )
        return cls(df, tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> Timeline:
        """Filter rows before any subsequent window functions are evaluated."""
        return replace(self, _rows=self._rows.where(condition))

    def with_values(self, **columns: Column) -> Timeline:
        """Add columns computed from row-level expressions."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def with_columns(self, **window_fns: SlicedWindowFunction) -> Timeline:
        """Add one column per window function. Subsequent calls reuse the same shuffle."""
        is_sliced = _SLICE_COLUMN in self._rows.columns
        slice_keys = [*self.keys, _SLICE_COLUMN] if is_sliced else self.keys
        window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        df = self._rows.withColumns(
            {name: fn.inside(window) for name, fn in window_fns.items()}
        )
        if is_sliced:
            # Safe to broadcast: about one row per slice, capped by `skew.MAX_SLICES`.
            df = null_safe_join(
                df, F.broadcast(self._carried(window_fns)), slice_keys, "left"
            )
        combined_columns = {
            name: fn.combine(
                F.col(name), F.col("_carried")[name] if is_sliced else F.lit(None)
            )
            for name, fn in window_fns.items()
        }
        return replace(self, _rows=df.withColumns(combined_columns).drop("_carried"))

    def runs(self, *columns: str) -> DataFrame:
        """Return one row per run of consecutive rows with equal ``columns`` (null-safe comparison).

        The output has the keys, the order columns of the run's first row, ``columns``, ``run_number``
        (1-based), ``run_length`` and ``next_run`` (the order columns of the next run's first row).
        """
        values = F.struct(*columns)
        numbered = self.with_columns(
            _before=lag(values), _place=running_count(), _n_rows=total_sum(F.lit(1))
        )
        run_starts = numbered.where(~values.eqNullSafe(F.col("_before"))).with_columns(
            run_number=running_count(),
            next_run=lead(F.struct(*self.order)),
            _next_place=lead("_place"),
        )
        run_length = F.coalesce("_next_place", F.col("_n_rows") + 1) - F.col("_place")
        return run_starts.rows.select(
            *self.keys,
            *self.order,
            *columns,
            "run_number",
            run_length.alias("run_length"),
            "next_run",
        )

    def _carried(self, window_fns: dict[str, SlicedWindowFunction]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries_df = (
            self._rows.where(F.col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(fn.summary(sort_key).alias(name) for name, fn in window_fns.items()))
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        cross_slice_columns = (
            fn.across(F.col(name), window).alias(name)
            for name, fn in window_fns.items()
        )
        return summaries_df.select(
            *self.keys, _SLICE_COLUMN, F.struct(*cross_slice_columns).alias("_carried")
        )


def _assign_hot_key_slices(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return hot-key rows with a slice ID assigned by range-partitioning on ``order_by``."""
    df = df.where(hot_keys.matches)
    if newest_by:
        # Deduplicate first, because range partitioning cannot split rows with equal sort keys.
        df = latest_per_key(df, order_by, newest_by)
    partitioned_df = df.repartitionByRange(hot_keys.n_slices, *order_by)
    # Materialize, or Spark would sample different range bounds each time the plan is evaluated.
    return pin(partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
