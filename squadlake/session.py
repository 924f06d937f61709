"""Spark session setup and accessors for the library's configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.squadlake.broadcastBytes"
MIN_SLICE_ROWS = "spark.squadlake.minSliceRows"
# With the default value, a file stream launches one task per new file just to read its size.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

RECOMMENDED_SETTINGS = {
    # See `require_utf8`. The other settings save time or storage and do not affect results.
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this type has the Parquet statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative and streaming jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Silver reads nearly every field of a document, so variant shredding only adds overhead.
    "spark.sql.variant.inferShreddingSchema": "false",
}
_CHECKED_FOR_UTF8: set[str] = set()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("squadlake")
        .config(map=merged_settings)
        .getOrCreate()
    )
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, get_default_parallelism(spark))
    return spark


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def require_utf8(spark: SparkSession) -> None:
    """Raise unless the executors' default charset is UTF-8 (the default since Java 18).

    Spark decodes variant strings with the default charset, so any other silently corrupts names.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _CHECKED_FOR_UTF8:
        return
    charset_expr = "reflect('java.nio.charset.Charset', 'defaultCharset')"
    charset = spark.range(1, numPartitions=1).selectExpr(charset_expr).first()[0]
    if charset != "UTF-8":
        raise RuntimeError(
            f"Java's charset is {charset}; start Spark with LC_ALL=C.UTF-8"
        )
    _CHECKED_FOR_UTF8.add(app_id)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a skewed key across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "10000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
