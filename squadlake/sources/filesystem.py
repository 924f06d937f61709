"""Path utilities for any Hadoop-compatible file system that Spark can access."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's readers report it."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a percent-encoded URI."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def require(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any paths are equal or nested, since an overwrite replaces the entire folder."""
    folders = sorted(qualify_path(spark, path) + "/" for path in paths)
    for parent, child in pairwise(folders):
        if child.startswith(parent):
            raise ValueError(f"These must be separate folders: {parent}, {child}")


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths that match a glob ``pattern``."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def create_marker(spark: SparkSession, path: str, overwrite: bool = False) -> None:
    """Create an empty marker file. Fail if it already exists, unless ``overwrite`` is set."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, overwrite).close()


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` of the first non-hidden, non-empty file found at or under ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if entry.getPath().getName().startswith(("_", ".")):
            continue
        if entry.isDirectory():
            if first_bytes := read_first_bytes(
                spark, entry.getPath().toString(), n_bytes
            ):
                return first_bytes
        elif entry.getLen():
            stream = fs.open(entry.getPath())
            try:
                return bytes(stream.readNBytes(n_bytes))
            finally:
                stream.close()
    return b""


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary folder under ``parent`` and delete it on exit."""
    folder = qualify_path(spark, f"{parent}/scratch_{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds.

    Existing data is never deleted. It is kept in a sibling backup, ``_NAME.replaced_TIME_ID``.
    """
    fs, target_path = _resolve(spark, qualify_path(spark, path))
    # Spark treats a name containing "=" as a partition, even with a leading underscore.
    hidden_prefix = (
        f"{target_path.getParent()}/_{target_path.getName().replace('=', '-')}"
    )
    write_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}_{uuid.uuid4().hex}"
    staging_root, staging_path, backup_path = (
        _resolve(spark, f"{hidden_prefix}.{suffix}")[1]
        for suffix in (
            f"incoming_{write_id}",
            f"incoming_{write_id}/content",
            f"replaced_{write_id}",
        )
    )
    try:
        yield staging_path.toString()
        if target_existed := fs.exists(target_path):
            _rename(fs, target_path, backup_path)
        try:
            _rename(fs, staging_path, target_path)
        except Exception:
            if target_existed:
                _rename(fs, backup_path, target_path)
            raise
    finally:
        fs.delete(staging_root, True)
    spark.catalog.refreshByPath(path)


def _rename(fs, source_path, target_path) -> None:
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source_path} to {target_path}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
