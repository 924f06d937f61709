"""Readers for the five Parquet tables in a data directory, each the input to one pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from squadlake import schemas


def path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the teams to fetch, one row per team."""
    return spark.read.schema(schemas.TEAMS).parquet(path(data_dir, "teams"))


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API call log. Rows with the same ``request_id`` are duplicates."""
    return spark.read.schema(schemas.CALL_LOG).parquet(path(data_dir, "api_responses"))


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text content of each landed file."""
    return spark.read.schema(schemas.LANDED_FILES).parquet(
        path(data_dir, "landed_files")
    )


def squad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze documents as nested columns."""
    return spark.read.schema(schemas.SQUAD_DOCUMENTS).parquet(
        path(data_dir, "squad_documents")
    )


def player_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Silver rows from all past runs. Rows with the same ``row_id`` are duplicates."""
    return spark.read.schema(schemas.PLAYER_SNAPSHOTS).parquet(
        path(data_dir, "player_snapshots")
    )
