"""Table registration in the Spark session catalog."""

import json
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from squadlake import workspace
from squadlake.sources import filesystem, tables


def qualified_table_name(database: str, table: str) -> str:
    """Return the database-qualified table name, quoted for SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database in the shared directory for temporary results."""
    database = workspace.unique_name(label)
    location = workspace.new_scratch_path(spark, "database")
    spark.sql(
        f"CREATE DATABASE {_quote_identifier(database)} LOCATION :location",
        {"location": location},
    )
    return database


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> str:
    """Register ``path`` as an external table and return its qualified name.

    No data is moved, and an existing table keeps its location. An external table at ``path`` with
    a stale schema is recreated with the given schema and partitioning. Any other existing table
    keeps its definition.
    """
    table_name = qualified_table_name(database, table)
    location = filesystem.qualify_path(spark, path)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    if spark.catalog.tableExists(table_name) and _has_stale_schema(
        spark, table_name, location, schema
    ):
        # Dropping an external table removes only the catalog entry, not the data.
        spark.sql(f"DROP TABLE {table_name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) "
        f"USING {tables.table_format(spark)} {partition_clause} LOCATION :location",
        {"location": location},
    )
    refresh_table(spark, table_name)
    return table_name


def refresh_table(spark: SparkSession, table_name: str) -> None:
    """Sync a table's metadata with its files, including added and removed partitions."""
    metadata = _describe_table(spark, table_name)
    if (
        metadata.get("partition_columns")
        and metadata.get("provider") in tables.FILE_FORMATS
    ):
        spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(table_name)


def _has_stale_schema(
    spark: SparkSession, table_name: str, location: str, schema: StructType
) -> bool:
    """Return whether the table is external, is stored at ``location`` and does not match ``schema``."""
    expected_dtypes = {field.name: field.dataType.simpleString() for field in schema}
    if dict(spark.table(table_name).dtypes) == expected_dtypes:
        return False
    metadata = _describe_table(spark, table_name)
    if metadata.get("type") != "EXTERNAL":
        return False
    candidate_paths = {metadata["location"], unquote(metadata["location"])}
    return location in {
        filesystem.qualify_path(spark, path) for path in candidate_paths
    }


def _describe_table(spark: SparkSession, table_name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} AS JSON").first()[0]
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
