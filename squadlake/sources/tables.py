"""Tables stored at a path, in the format that ``spark.sql.sources.default`` names (Parquet)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadlake.sources import filesystem

# Plain file formats. Table formats track schema and partitions in their own metadata log.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


class WriteResult(NamedTuple):
    """A table read back after a write, and the number of rows written."""

    rows: DataFrame
    n_written: int


def table_format(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.sources.default").lower()


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the table at ``path``.

    Pass ``schema`` for a partitioned table. Otherwise the partition column moves to the end,
    its type is inferred from folder names, and an empty table cannot be read.
    """
    if schema is None:
        return spark.read.load(path)
    read_schema = schema if table_format(spark) in FILE_FORMATS else None
    return spark.read.load(path, schema=read_schema).select(*schema.names)


def enforce_constraint(df: DataFrame, constraint: Column | None) -> DataFrame:
    """Add a check that fails the write if ``constraint`` is false for any row. Nulls pass."""
    if constraint is None:
        return df
    violation_error = F.raise_error(F.lit(f"A row breaks the constraint {constraint}"))
    return df.where(F.when(~constraint, violation_error).isNull())


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> WriteResult:
    """Overwrite the table with ``df`` via a staging folder. A failure leaves it unchanged."""
    with filesystem.replacing(df.sparkSession, path) as staging_path:
        n_written = _write(df, staging_path, "error", partition_by)
    return WriteResult(read_table(df.sparkSession, path, df.schema), n_written)


def append_to_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> WriteResult:
    """Append ``df`` to the table without modifying existing files."""
    n_written = _write(df, path, "append", partition_by)
    return WriteResult(read_table(df.sparkSession, path, df.schema), n_written)


def _write(df: DataFrame, path: str, mode: str, partition_by: Sequence[str]) -> int:
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.save(path, mode=mode, partitionBy=list(partition_by))
    return observation.get["rows"]
