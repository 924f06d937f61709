"""A hash-partitioned table that is updated by key, rewriting only the changed partitions.

It is a plain partitioned table with one partition per hash *bucket*. Spark stages the new files of
an update and then swaps whole partitions, so a failed write leaves the table unchanged.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadlake.sources import filesystem, tables

_BUCKET_PREFIX = "hash_bucket_of_"


@dataclass(frozen=True)
class KeyedTable:
    """A hash-partitioned table at ``path``. Concurrent writers are not supported.

    Updates rewrite whole buckets, so choose ``n_buckets`` for the table's eventual size, ideally
    as a divisor of the number of shuffle partitions. DataFrames read before an update cannot be
    used after it unless they are checkpointed.
    """

    path: str
    n_buckets: int = 8

    @property
    def bucket_column(self) -> str:
        return f"{_BUCKET_PREFIX}{self.n_buckets}"

    def bucket(self, key: str) -> Column:
        """Return the bucket ID for ``key``.

        Uses Spark's shuffle hash, so each task writes to few buckets after a shuffle on ``key``.
        """
        return F.pmod(F.hash(key), F.lit(self.n_buckets))

    def read(
        self,
        spark: SparkSession,
        schema: StructType | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame | None:
        """Read the table, or only the given ``buckets``. Return None before the first update."""
        partition_names = filesystem.glob_names(spark, f"{self.path}/[^_.]*=*")
        if not partition_names:
            return None
        if not partition_names[0].startswith(f"{self.bucket_column}="):
            raise ValueError(
                f"{self.path} is not laid out in {self.n_buckets} hash buckets"
            )
        read_schema = schema and StructType([*schema]).add(
            self.bucket_column, "integer"
        )
        df = tables.read_table(spark, self.path, read_schema)
        if buckets is not None:
            df = df.where(F.col(self.bucket_column).isin(*buckets))
        return df.drop(self.bucket_column)

    def update(
        self,
        df: DataFrame,
        key: str,
        buckets: Collection[int] | None = None,
        compared: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table, or the given ``buckets``, with ``df`` and return the updated table.

        Only changed buckets are written. If ``compared`` is given, change detection reads only
        those columns, so they must reflect every change.
        """
        spark = df.sparkSession
        existing_df = self.read(spark, df.schema, buckets)
        if existing_df is None:
            # Write at least one partition so that an empty table still has a schema.
            self._write(df, key, {0})
        elif changed_buckets := self._differing(
            existing_df, df, key, compared or df.columns
        ):
            self._write(
                df.where(self.bucket(key).isin(*changed_buckets)), key, changed_buckets
            )
        return self.read(spark, df.schema)

    def _differing(
        self, old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
    ) -> set[int]:
        """Find changed buckets by comparing sums of row hashes, which avoids shuffling the rows."""
        # xxhash64 skips nulls, so also hash a null flag for each column.
        row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20, 0)")
        bucket = self.bucket(key).alias("bucket")
        signed_hashes = old_df.select(bucket, (-row_hash).alias("hash")).union(
            new_df.select(bucket, row_hash)
        )
        checksum_diffs = signed_hashes.groupBy("bucket").sum("hash").collect()
        return {bucket_id for bucket_id, diff in checksum_diffs if diff}

    def _write(self, df: DataFrame, key: str, target_buckets: set[int]) -> None:
        """Overwrite the buckets present in ``df`` and truncate any other ``target_buckets``."""
        observation = Observation()
        bucketed_df = df.withColumn(self.bucket_column, self.bucket(key))
        bucketed_df.observe(
            observation, F.collect_set(self.bucket_column).alias("filled")
        ).write.save(
            self.path,
            mode="overwrite",
            partitionBy=self.bucket_column,
            partitionOverwriteMode="dynamic",
        )
        for bucket_id in target_buckets.difference(observation.get["filled"]):
            df.limit(0).write.save(
                f"{self.path}/{self.bucket_column}={bucket_id}", mode="overwrite"
            )
