"""Distributed file listing and reading, run as two separate steps on the executors.

Spark's file readers hold the full listing on the driver, skip empty files, and cannot be limited to
the files missing from a table. This module accesses storage through Arrow, which supports
``file``, ``hdfs``, ``s3``, ``gs`` and ``abfs`` URIs. Folders are listed level by level, and
no process holds more than the listings of one folder and its parents.
"""

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from squadlake import session
from squadlake.sources import filesystem
from squadlake.workspace import pin

# Estimated cost of opening a file, used when sizing read partitions.
OPEN_COST_BYTES = 32 * 1024
_SUPPORTED_SCHEMES = ("file:", "hdfs:", "s3:", "gs:", "abfs:", "abfss:")
# n_bytes is null for folders.
_ENTRY_SCHEMA = "source_file string, n_bytes long"
_ROOT_ENTRY_EXPRS = ("'' AS source_file", "bigint(NULL) AS n_bytes")
# Like Spark, ignore files and folders whose names start with an underscore or a dot.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[_.]")
# The Hadoop shell adds this suffix to a file while its upload is in progress.
_COPYING_SUFFIX = "._COPYING_"
# A streaming plan is fixed, so folders are repartitioned to this depth, then listed recursively.
_FAN_OUT_LEVELS = 3
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 1024 * 1024


def arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub("^s3[an]:", "s3:", filesystem.to_uri(spark, path))


def can_list(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder on a file system that Arrow supports."""
    return arrow_uri(spark, path).startswith(
        _SUPPORTED_SCHEMES
    ) and not filesystem.is_file(spark, path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative path (``source_file``) and ``n_bytes`` of each file under ``folder``.

    The listing is checkpointed, so a retried task sees the same files even if more have arrived.
    """
    filesystem.require(spark, folder)
    uri = arrow_uri(spark, folder)
    is_folder = F.isnull("n_bytes")
    folders = spark.range(1, numPartitions=1).selectExpr(*_ROOT_ENTRY_EXPRS)
    files_by_level = []
    while True:
        observation = Observation()
        entries = pin(
            _expand_folders(folders, uri).observe(
                observation, F.count_if(is_folder).alias("n")
            )
        )
        files_by_level.append(entries.where(~is_folder))
        if not observation.get["n"]:
            return reduce(DataFrame.union, files_by_level)
        n_partitions = min(
            observation.get["n"],
            max(
                session.get_default_parallelism(spark),
                session.get_shuffle_partitions(spark),
            ),
        )
        folders = entries.where(is_folder).repartition(n_partitions, "source_file")


def read_listed_files(files: DataFrame, folder: str) -> DataFrame:
    """Read a `list_files` listing into source_file and raw content, sizing partitions by bytes."""
    spark = files.sparkSession
    n_files, n_bytes = files.agg(F.count("*"), F.zeroifnull(F.sum("n_bytes"))).first()
    n_partitions_by_size = math.ceil(
        (n_bytes + n_files * OPEN_COST_BYTES) / session.get_max_partition_bytes(spark)
    )
    n_partitions = max(
        1,
        min(n_files, max(session.get_default_parallelism(spark), n_partitions_by_size)),
    )
    repartitioned_files = files.select("source_file").repartition(
        n_partitions, "source_file"
    )
    return _read_contents(repartitioned_files, arrow_uri(spark, folder))


def stream_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream source_file and content once for each file under ``folder``, when it is non-empty.

    Every micro-batch relists the folder and opens only new files. Processed file names are kept in
    the state store, which is distributed across the executors and saved with the checkpoint.
    """
    uri = arrow_uri(spark, folder)
    source_file = F.col("source_file")
    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    entries = trigger_stream.selectExpr(*_ROOT_ENTRY_EXPRS)
    for _ in range(_FAN_OUT_LEVELS):
        entries = _expand_folders(entries, uri).repartition(
            session.get_default_parallelism(spark), source_file
        )
    files = _expand_folders(entries, uri, recursive=True)
    ready_files = files.where(
        (F.col("n_bytes") > 0) & ~source_file.endswith(_COPYING_SUFFIX)
    )
    return _read_contents(ready_files.select(source_file).dropDuplicates(), uri)


def _read_contents(files: DataFrame, uri: str) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows, buffered_bytes = [], 0
        for (relative_path,) in _rows(batches):
            with fs.open_input_stream(
                f"{root}/{relative_path}", compression=None
            ) as stream:
                rows.append({"source_file": relative_path, "content": stream.read()})
            buffered_bytes += OPEN_COST_BYTES + len(rows[-1]["content"])
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    contents = files.mapInArrow(read_partition, "source_file string, content binary")
    return contents.withColumn("content", F.col("content").cast("string"))


def _expand_folders(entries: DataFrame, uri: str, recursive: bool = False) -> DataFrame:
    """Replace each folder entry with its direct children or, if ``recursive``, all its files."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expanded_entries = _walk_entries(
            _rows(batches), *FileSystem.from_uri(uri), recursive
        )
        while chunk := list(islice(expanded_entries, _NAMES_PER_BATCH)):
            paths, sizes = map(list, zip(*chunk))
            yield pa.record_batch(
                {"source_file": paths, "n_bytes": pa.array(sizes, pa.int64())}
            )

    return entries.mapInArrow(expand_partition, _ENTRY_SCHEMA)


def _walk_entries(
    entries: Iterator[tuple], fs: FileSystem, root: str, recursive: bool
) -> Iterator[tuple]:
    for relative_path, n_bytes in entries:
        if n_bytes is None:
            children = _list_visible_entries(relative_path, fs, root)
            yield from (
                _walk_entries(children, fs, root, recursive) if recursive else children
            )
        else:
            yield relative_path, n_bytes


def _list_visible_entries(folder: str, fs: FileSystem, root: str) -> Iterator[tuple]:
    for entry in fs.get_file_info(FileSelector(f"{root}/{folder}".rstrip("/"))):
        relative_path = entry.path.removeprefix(f"{root}/")
        if not _HIDDEN_PATH_PATTERN.search(relative_path):
            yield relative_path, (
                None if entry.type == FileType.Directory else entry.size
            )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())
