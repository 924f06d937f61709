"""Bronze layer: raw documents, one per row.

Documents are stored as variants. This preserves nesting, unknown fields and per-value types,
avoids a schema inference pass, and keeps an irregular document from affecting the others.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from squadlake import schemas, session
from squadlake.functions import documents, variants
from squadlake.operators.parsing import may_exceed_parser_limit, with_document
from squadlake.sources.landing import (
    CORRUPT_RECORD_COLUMN,
    SMALL_FILE_SETTINGS,
    TEXT_READERS,
    read_landing,
)
from squadlake.sources.tables import WriteResult, enforce_constraint, replace_table

logger = logging.getLogger(__name__)

_BRONZE_COLUMNS = ("is_corrupt", "is_valid", "stamp", "document", "raw_text")


def drop_blank_texts(df: DataFrame) -> DataFrame:
    return df.where(F.col("content").rlike(r"\S"))


def to_bronze(raw_df: DataFrame, keep_all_text: bool = False) -> DataFrame:
    """Parse ``content`` and replace it with the Bronze columns.

    Text that is not a single JSON object is marked corrupt and kept in ``raw_text``, with a null
    ``document``. ``stamp`` (ingestion metadata) and ``is_valid`` are separate columns so that rows
    can be filtered without reading the document.
    """
    parsed_df = with_document(raw_df, "content")
    parsed_df = parsed_df.withColumn(
        "is_corrupt", ~variants.is_object(F.col("document"))
    )
    document = F.col("document")
    is_corrupt = F.col("is_corrupt")
    return parsed_df.select(
        *(name for name in raw_df.columns if name != "content"),
        is_corrupt,
        documents.is_valid(document).alias("is_valid"),
        F.when(~is_corrupt, documents.extract_ingestion_metadata(document)).alias(
            "stamp"
        ),
        F.when(~is_corrupt, document).alias("document"),
        F.when(is_corrupt | keep_all_text, F.col("content")).alias("raw_text"),
    )


def load_bronze(
    spark: SparkSession,
    landing: str,
    path: str,
    layout: str | None = None,
    constraint: Column | None = None,
) -> WriteResult:
    """Overwrite the Bronze table from the landing zone and log the schema and data quality issues."""
    with session.overridden(spark, SMALL_FILE_SETTINGS if layout != "table" else {}):
        raw_df = read_landing(spark, landing, layout)
        is_text = layout is None or layout in TEXT_READERS
        bronze_df = enforce_constraint(
            to_bronze(drop_blank_texts(raw_df)) if is_text else raw_df, constraint
        )
        observation = Observation()
        result = replace_table(
            bronze_df.observe(observation, *_findings(bronze_df, is_text)), path
        )
    metrics = observation.get
    logger.info(
        "Bronze holds %d documents of the schema %s",
        result.n_written,
        metrics.pop("schema"),
    )
    for issue, count in metrics.items():
        if count:
            logger.warning("%d of %d documents %s", count, result.n_written, issue)
    return result


def _findings(df: DataFrame, is_text: bool) -> list[Column]:
    """Build the schema aggregate and data quality counts. Each count's alias is its log message."""
    if is_text:
        is_invalid = ~F.col("is_corrupt") & ~F.col("is_valid")
        schema = F.schema_of_variant_agg("document")
        corrupt_text = F.col("raw_text")
    else:
        is_invalid = F.lit(False)
        schema = F.lit(df.schema.simpleString())
        corrupt_text = (
            F.col(CORRUPT_RECORD_COLUMN)
            if CORRUPT_RECORD_COLUMN in df.columns
            else F.lit(None)
        )
    return [
        schema.alias("schema"),
        F.count(corrupt_text).alias("are corrupt"),
        F.count_if(may_exceed_parser_limit(corrupt_text)).alias(
            "may only be too long for the parser"
        ),
        F.count_if(is_invalid).alias("lack the expected shape"),
    ]


def describe_documents(bronze_df: DataFrame) -> DataFrame:
    """Return a flat summary of each Bronze row: source, ingestion metadata, status and size."""
    document = F.col("document")
    return bronze_df.select(
        *(name for name in bronze_df.columns if name not in _BRONZE_COLUMNS),
        "is_corrupt",
        "stamp.*",
        documents.status(document).alias("status"),
        documents.group_count(document).alias("n_groups"),
        F.when(~F.col("is_corrupt"), documents.member_count(document)).alias(
            "n_members"
        ),
    )


def deduplicate(docs_df: DataFrame) -> DataFrame:
    """Deduplicate nested documents, keeping the earliest loaded and counting the copies.

    The full document is the grouping key. Documents have to be shuffled once for the write anyway,
    and partial aggregation removes duplicates within each task before that shuffle.
    """
    grouped_df = docs_df.groupBy(*schemas.DOCUMENT.names).agg(
        F.min(F.struct("loaded_at", "doc_id")).alias("first"),
        F.count("*").alias("n_copies"),
    )
    return grouped_df.select(
        "first.doc_id", "first.loaded_at", *schemas.DOCUMENT.names, "n_copies"
    )
