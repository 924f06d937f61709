"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from squadlake import session
from squadlake.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_ROW_OVERHEAD_BYTES = 48
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class SizedFrame:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= session.get_broadcast_threshold(self.rows.sparkSession)

    def n_tasks(self, rows_per_task: int) -> int:
        """Return the task count for expensive per-row work, whose cost Spark cannot estimate."""
        parallelism = session.get_default_parallelism(self.rows.sparkSession)
        return max(min(parallelism, self.n_rows), self.n_rows // rows_per_task, 1)

    def bounding(self, derived_df: DataFrame) -> SizedFrame:
        """Wrap a DataFrame derived from this one, reusing this size. It must be no larger."""
        return replace(self, rows=derived_df)

    def select(self, *columns: Column | str) -> SizedFrame:
        return self.bounding(self.rows.select(*columns))

    def renamed(self, **new_names: str) -> SizedFrame:
        return self.bounding(self.rows.withColumnsRenamed(new_names))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="squadlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return filesystem.qualify_path(
        spark, f"{get_shared_folder(spark)}/{unique_name(prefix)}"
    )


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `pin_as_table` writes within the block on exit, even after an error.

    DataFrames that read them are invalid afterwards, so write the final result inside the block.
    """
    with filesystem.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint, so plans that reuse it do not recompute it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table. Use instead of `pin` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, and every self-join squares that estimate
    until query planning stalls. Writing a table resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    scope_folder = _scope_folder.get()
    path = (
        f"{scope_folder}/{unique_name('step')}"
        if scope_folder
        else new_scratch_path(spark, "step")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_size(
    rows: DataFrame, keep: Callable[[DataFrame], DataFrame] = pin
) -> SizedFrame:
    """Materialize ``rows``, collecting its row count and estimated memory size in the same pass."""
    observation = Observation()
    materialized_df = keep(
        rows.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(_estimate_row_bytes(rows)).alias("bytes"),
        )
    )
    return SizedFrame(
        materialized_df, observation.get["rows"], observation.get["bytes"] or 0
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.schema)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return row_bytes
