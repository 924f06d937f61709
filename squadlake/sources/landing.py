"""Read and write the landing zone, which holds raw documents for Bronze in one of five layouts:

``files``      one document per file, usually multiline JSON
``lines``      one document per line
``envelopes``  ingestion output: one document per line, wrapped with its request metadata
``inferred``   one document per file, read into nested columns using schema inference
``table``      a stored table of documents already parsed into nested columns

The first three are read into a string column ``content``, along with source metadata columns.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake import schemas, workspace
from squadlake.functions import documents, variants
from squadlake.operators.parsing import with_document
from squadlake.sources import filesystem, inventory, tables

# For Spark's built-in file readers, which by default start a task for every 32 small files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": inventory.OPEN_COST_BYTES}
# In the inferred layout, holds the raw text of any file that is not a single JSON object.
CORRUPT_RECORD_COLUMN = "_corrupt_text"
_ENVELOPE_SCHEMA = "request_id long, team_id long, was_stamped boolean, document string"
_ENVELOPE_PREFIX_PATTERN = (
    r'\A\{"request_id":-?\w+,"team_id":-?\w+,"was_stamped":\w+,"document":'
)
_ENVELOPES_MARKER = "_envelopes"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def land(successful_calls: DataFrame, folder: str, append: bool = False) -> None:
    """Write successful responses as envelopes, adding ingestion metadata unless ``was_stamped``.

    JSON Lines avoids a small file per payload and keeps the output splittable. The envelope records
    the requested team, which a payload's existing metadata may omit. A failed write leaves the
    landing folder unchanged.
    """
    spark = successful_calls.sparkSession
    metadata = documents.build_ingestion_metadata(
        F.col("requested_at"), F.col("source"), F.col("team_id")
    )
    header = F.format_string(
        '{"request_id":%s,"team_id":%s,"was_stamped":%s,"document":',
        "request_id",
        "team_id",
        "was_stamped",
    )
    payload = documents.add_ingestion_metadata(
        F.col("body"), F.col("was_stamped"), metadata
    )
    lines = successful_calls.select(F.concat(header, payload, F.lit("}")))
    if append:
        lines.write.mode("append").text(folder)
    else:
        with filesystem.replacing(spark, folder) as staging_path:
            lines.write.text(staging_path)
    # The marker identifies the layout even when the output is empty.
    filesystem.create_marker(spark, f"{folder}/{_ENVELOPES_MARKER}", overwrite=True)


def read_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Read request_id, team_id, was_stamped and content (the raw line for a corrupt record)."""
    lines = spark.read.json(
        folder, f"{_ENVELOPE_SCHEMA}, line string", columnNameOfCorruptRecord="line"
    )
    content = F.coalesce("line", "document").alias("content")
    return lines.select("request_id", "team_id", "was_stamped", content)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return source_file and content for every file under ``folder``.

    Listing runs on the executors if Arrow supports the path. Otherwise this falls back to Spark's
    file reader, which skips empty files.
    """
    if inventory.can_list(spark, folder):
        return require_no_envelopes(
            inventory.read_listed_files(inventory.list_files(spark, folder), folder)
        )
    return _decode_files(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True), folder
    )


def stream_files(spark: SparkSession, folder: str, **options: int | str) -> DataFrame:
    """Stream the same rows as `read_files`, skipping empty files.

    The executors list the folder and track processed files. Spark's file source does both on the
    driver, and is used only if ``options`` are given or only Hadoop can resolve ``folder``.
    The two sources cannot resume from each other's checkpoints.
    """
    if (
        not options
        and filesystem.exists(spark, folder)
        and inventory.can_list(spark, folder)
    ):
        return require_no_envelopes(inventory.stream_new_files(spark, folder))
    files = spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True, **options
    )
    return _decode_files(files, folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return source_file and content for every line of the files under ``folder``."""
    lines = spark.read.text(folder, recursiveFileLookup=True)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return _decode_files(
        lines.select(path.alias("path"), F.col("value").alias("content")), folder
    )


def read_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents into nested columns, inferring the schema from all of them.

    Best for clean data: inference costs an extra pass, and one mismatched value widens its whole
    column to string, which Silver has to reparse. The other layouts are parsed into variants.
    """
    # Compact into JSON Lines first, so the many small files are listed and opened only once.
    jsonl_path = workspace.new_scratch_path(spark, "lines")
    content = F.col("content")
    parsed_df = with_document(
        read_files(spark, folder).where(content.rlike(r"\S")), content
    )
    json_line = F.when(
        variants.is_object(F.col("document")), documents.to_single_line(content)
    )
    parsed_df.select(
        json_line.otherwise(F.to_json(F.struct(content.alias(CORRUPT_RECORD_COLUMN))))
    ).write.text(jsonl_path)
    docs = spark.read.json(jsonl_path)
    return docs if docs.columns else spark.read.json(jsonl_path, schemas.DOCUMENT)


TEXT_READERS = {"files": read_files, "lines": read_lines, "envelopes": read_envelopes}
READERS = {**TEXT_READERS, "inferred": read_inferred, "table": tables.read_table}


def detect_layout(spark: SparkSession, folder: str) -> str:
    """Return ``envelopes`` if a marker or sampled file shows ingestion output, else ``files``."""
    if filesystem.exists(spark, f"{folder}/{_ENVELOPES_MARKER}"):
        return "envelopes"
    first_bytes = filesystem.read_first_bytes(spark, folder, 200)
    return (
        "envelopes"
        if re.match(_ENVELOPE_PREFIX_PATTERN.encode(), first_bytes)
        else "files"
    )


def read_landing(
    spark: SparkSession, folder: str, layout: str | None = None
) -> DataFrame:
    """Read a landing folder. Raise FileNotFoundError if it does not exist."""
    filesystem.require(spark, folder)
    layout = layout or detect_layout(spark, folder)
    if layout not in READERS:
        raise ValueError(
            f"Unknown layout {layout!r}; expected one of {', '.join(READERS)}"
        )
    return READERS[layout](spark, folder)


def _decode_files(files: DataFrame, folder: str) -> DataFrame:
    prefix = filesystem.qualify_path(files.sparkSession, folder) + "/"
    source_file = F.replace("path", F.lit(prefix)).alias("source_file")
    return require_no_envelopes(
        files.select(source_file, F.col("content").cast("string"))
    )


def require_no_envelopes(df: DataFrame) -> DataFrame:
    """Fail the query on any envelope, which would silently yield no players if read as a document."""
    content = F.col("content")
    error_message = F.format_string(
        "%s holds envelopes; read it with that layout", "source_file"
    )
    validated_content = F.when(
        F.left(content, F.lit(200)).rlike(_ENVELOPE_PREFIX_PATTERN),
        F.raise_error(error_message),
    )
    return df.withColumn("content", validated_content.otherwise(content))
