"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from squadlake import session
from squadlake.llm.arrays import slice_by_size
from squadlake.operators.columns import unique_column_name
from squadlake.operators.lookup import join_lookup
from squadlake.workspace import pin_as_table

_BUCKETS_PER_PARTITION = 4


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    struct_col = unique_column_name("fields", df)
    struct_df = df.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def encode_utf8(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def digest(data: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 of ``data``, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text_col: str,
    return_type: pa.DataType,
    batch_bytes: int = 1 << 20,
) -> Column:
    """Apply ``function`` to arrays of whole UTF-8 texts, in batches of about ``batch_bytes``."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch) for batch in slice_by_size(texts, batch_bytes)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return apply_in_batches.asNondeterministic()(encode_utf8(text_col))


class Numbered(NamedTuple):
    """Materialised rows with a unique surrogate key in the column named by ``key``.

    Source ids may be null or duplicated. The surrogate key lets an operator work on a narrow
    projection and still join each result back to exactly one row.
    """

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, df: DataFrame) -> "Numbered":
        """Add a surrogate key to ``df``.

        Plain Parquet scans are keyed by file path and row index. Other inputs are materialised
        with generated ids.
        """
        key = unique_column_name("row", df)
        if _scans_each_file_once(df):
            metadata = df.metadataColumn("_metadata")
            row_id = F.concat_ws(
                ":", F.hex(F.xxhash64(metadata["file_path"])), metadata["row_index"]
            )
            return cls(df.withColumn(key, row_id), key)
        return cls(
            pin_as_table(df.withColumn(key, F.monotonically_increasing_id())), key
        )

    def narrow(self, **columns: Column) -> DataFrame:
        """Select the surrogate key, aliased to ``row``, and the named ``columns``."""
        aliased_columns = (column.alias(name) for name, column in columns.items())
        return self.rows.select(F.col(self.key).alias("row"), *aliased_columns)

    def joined(self, results_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``results_df``, which is keyed by ``row``, back to the original rows."""
        base_df = self.rows.drop(
            *(name for name in results_df.columns if name != "row")
        )
        lookup_df = results_df.withColumnRenamed("row", self.key)
        return join_lookup(base_df, lookup_df, [self.key], how).drop(self.key)


def _scans_each_file_once(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain Parquet scan with no duplicate or nested root paths."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    paths = plan.relation().location().rootPaths().mkString("\n").split("\n")
    prefixes = sorted(f"{path}/" for path in paths)
    return not any(
        current.startswith(previous) for previous, current in pairwise(prefixes)
    )


def with_offset(
    df: DataFrame,
    group_col: str,
    order_col: str,
    tiebreak_cols: Sequence[str],
    size: Column,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` per group, and the group's ``total``.

    Rows are ordered by ``order_col``, which must be uniformly distributed over [0, 1), then by
    ``tiebreak_cols``. That range is split into buckets that are summed separately, so a task
    processes one bucket or the bucket sums, never a whole group. ``df`` is read twice, and
    ``group_col`` must not contain nulls.
    """
    n_buckets = _BUCKETS_PER_PARTITION * session.get_shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn("bucket", F.floor(F.col(order_col) * n_buckets))
    group_window = Window.partitionBy(group_col)
    bucket_sums_df = bucketed_df.groupBy(group_col, "bucket").agg(
        F.sum(size).alias("sum")
    )
    bucket_offsets_df = bucket_sums_df.select(
        group_col,
        "bucket",
        (F.sum("sum").over(group_window.orderBy("bucket")) - F.col("sum")).alias(
            "offset"
        ),
        F.sum("sum").over(group_window).alias("total"),
    )
    cumulative_window = (
        Window.partitionBy(group_col, "bucket")
        .orderBy(order_col, *tiebreak_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = bucketed_df.join(bucket_offsets_df.hint("merge"), [group_col, "bucket"])
    offset = F.col("offset") + F.sum(size).over(cumulative_window) - size
    return joined_df.withColumn("offset", offset).drop("bucket")
