"""Incremental ingestion into an append-only Bronze table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.plans.bronze import to_bronze
from squadlake.sources import filesystem, inventory
from squadlake.sources.tables import WriteResult, append_to_table, read_table
from squadlake.workspace import pin


def list_new_files(
    spark: SparkSession, landing_path: str, bronze_path: str
) -> DataFrame:
    """Return the `inventory.list_files` rows for landing files that are not yet in Bronze."""
    files = inventory.list_files(spark, landing_path)
    if not filesystem.exists(spark, bronze_path):
        return files
    ingested_files = read_table(spark, bronze_path, files.select("source_file").schema)
    return pin(files.join(ingested_files, "source_file", "anti"))


def append_new_files(
    spark: SparkSession, landing_path: str, bronze_path: str, run_number: int
) -> WriteResult:
    """Append new landing files to Bronze with their raw text, including empty and corrupt files.

    Files are matched by name only, so an ingested file is never read again.
    """
    new_files = list_new_files(spark, landing_path, bronze_path)
    bronze_df = to_bronze(
        inventory.read_listed_files(new_files, landing_path), keep_all_text=True
    )
    return append_to_table(
        bronze_df.withColumn("run_number", F.lit(run_number)), bronze_path
    )


def compute_file_checksums(bronze_df: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each raw text, for reconciliation with the source files."""
    return bronze_df.select(
        "source_file",
        "run_number",
        F.octet_length("raw_text").cast("long").alias("n_bytes"),
        F.sha2("raw_text", 256).alias("content_sha256"),
    )
