"""Compaction of the small files that repeated loads create in a table partitioned by month."""

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from squadlake.sources import filesystem

logger = logging.getLogger(__name__)

MONTH_COLUMN = "month_start"
TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when a partition's compacted files do not contain the same rows as the originals."""


def get_monthly_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Return month_start, n_files and n_bytes for each partition without opening its data files."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    month = F.regexp_extract("path", rf"/{MONTH_COLUMN}=([^/]+)/[^/]+$", 1).try_cast(
        "date"
    )
    return files.groupBy(month.alias(MONTH_COLUMN)).agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )


def compact(
    spark: SparkSession,
    path: str,
    before: date,
    target_bytes: int = TARGET_FILE_BYTES,
    max_workers: int = 8,
) -> list[date]:
    """Compact fragmented partitions into files of about ``target_bytes`` and return their months.

    A partition is eligible if its month has ended by ``before`` and its size divided by one less
    than its file count is under half the target, so a second call is a no-op. Compaction does not
    shuffle. New files are read back and verified before they replace the originals, and a partition
    that fails is left unchanged. Concurrent writes to these partitions are not allowed.
    """
    if target_bytes < 1:
        raise ValueError("The target size must be positive")
    has_month_ended = F.add_months(MONTH_COLUMN, 1) <= before
    is_fragmented = F.col("n_files") > 1 + 2 * F.col("n_bytes") / target_bytes

    def compact_partition(stats: Row) -> date:
        n_files = math.ceil(stats.n_bytes / target_bytes)
        _rewrite_partition(
            spark, f"{path}/{MONTH_COLUMN}={stats[MONTH_COLUMN]}", n_files
        )
        logger.info(
            "Merged %d files of %s into at most %d",
            stats.n_files,
            stats[MONTH_COLUMN],
            n_files,
        )
        return stats[MONTH_COLUMN]

    compacted_months: set[date] = set()
    # Repeat because better compression can leave the compacted files small enough to qualify again.
    while (
        eligible_partitions := get_monthly_file_stats(spark, path)
        .where(has_month_ended & is_fragmented)
        .collect()
    ):
        with ThreadPoolExecutor(max_workers) as pool:
            compacted_months.update(pool.map(compact_partition, eligible_partitions))
    return sorted(compacted_months)


def _rewrite_partition(spark: SparkSession, partition_path: str, n_files: int) -> None:
    source_df = spark.read.load(partition_path, mergeSchema=True)
    source_observation = Observation()
    checksum_aggs = _build_checksum_aggregates(source_df)
    with filesystem.replacing(spark, partition_path) as staging_path:
        _write_merged(
            source_df.observe(source_observation, *checksum_aggs), staging_path, n_files
        )
        written_checksum = (
            spark.read.load(staging_path, schema=source_df.schema)
            .agg(*checksum_aggs)
            .first()
        )
        if written_checksum.asDict() != source_observation.get:
            raise CompactionError(
                f"The new files of {partition_path} differ from the old ones"
            )


def _write_merged(rows: DataFrame, path: str, n_files: int) -> None:
    rows.coalesce(n_files).write.save(path, maxRecordsPerFile=0)


def _build_checksum_aggregates(rows: DataFrame) -> list[Column]:
    """Build order-independent checksum aggregates that cover every value and duplicate row."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(20, 0)"
    )
    return [
        F.count("*").alias("n_rows"),
        F.sum(row_hash).cast("string").alias("hash_sum"),
    ]
