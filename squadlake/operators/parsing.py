"""Strict JSON parsing of a text column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake import session
from squadlake.functions import variants
from squadlake.operators.columns import with_columns_once

# Spark's parser rejects longer strings, and the failure is indistinguishable from a syntax error.
MAX_STRING_LENGTH = 20_000_000
_MIN_TEXTS_PER_TASK = 500


def with_document(df: DataFrame, json_col: Column | str) -> DataFrame:
    """Add the variant ``document``, null unless ``json_col`` is exactly one valid JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel. The sentinel parses as the second and last
    element only if there is no trailing content.
    """
    session.require_utf8(df.sparkSession)
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit("["), F.try_validate_utf8(json_col), F.lit(","), sentinel, F.lit("]")
    )
    elements = F.try_parse_json(wrapped_json).try_cast("array<variant>")
    parsed = with_columns_once(df, {"_elements": elements})
    is_single_value = (F.array_size("_elements") == 2) & (
        F.get("_elements", 1).try_cast("long") == sentinel
    )
    return parsed.withColumn(
        "document", F.when(is_single_value, F.get("_elements", 0))
    ).drop("_elements")


def may_exceed_parser_limit(json_col: Column | str) -> Column:
    """Check whether a parse failure could be due to the length limit rather than invalid JSON."""
    return F.octet_length(json_col) > MAX_STRING_LENGTH


def parse_json_objects(df: DataFrame, json_col: Column | str) -> DataFrame:
    """Return the rows where ``json_col`` is exactly one JSON object, parsed into ``document``."""
    return with_document(df, json_col).where(variants.is_object(F.col("document")))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the rows are concentrated in too few partitions.

    Spark never splits a Parquet row group, and parsing JSON costs far more than shuffling it.
    Input with at least one file per core is returned unchanged.
    """
    parallelism = session.get_default_parallelism(df.sparkSession)
    if len(df.inputFiles()) >= parallelism:
        return df
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    target_size = F.greatest(F.sum("count") / parallelism, F.lit(_MIN_TEXTS_PER_TASK))
    is_skewed = partition_counts.agg(F.max("count") > 2 * target_size).first()[0]
    return df.repartition(parallelism) if is_skewed else df
