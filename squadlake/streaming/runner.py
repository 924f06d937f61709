"""Helpers for reading tables as streams and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from squadlake.sources import tables


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes all available data and terminates (``availableNow``).
    """

    checkpoint: str
    interval: str | None = None

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a table. The sink's commit log ensures exactly-once writes."""
        writer = stream.writeStream.format(tables.table_format(stream.sparkSession))
        return self._start(writer.option("path", path))

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. The last batch is replayed after a failure."""
        return self._start(
            stream.writeStream.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df)
            )
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def stream_table(
    spark: SparkSession, path: str, schema: StructType, **options: int | str
) -> DataFrame:
    """Stream rows from files as they arrive under ``path``.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    return spark.readStream.load(path, tables.table_format(spark), schema, **options)
