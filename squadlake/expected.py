"""Loads the DuckDB reference SQL that defines each query's expected result independently of Spark.

Each package stores these statements in its ``sql`` folder; tests compare query output against them.
"""

from importlib.resources import files
from types import ModuleType


def load_expected_sql(module: ModuleType, name: str) -> str:
    """Loads ``sql/<name>.sql`` from ``module``'s package and prepends the shared definitions."""
    return prepend_shared_definitions(
        (files(module.__package__) / "sql" / f"{name}.sql").read_text("utf-8")
    )


def prepend_shared_definitions(statement: str) -> str:
    definitions = (files("squadlake") / "definitions.sql").read_text("utf-8")
    return f"{definitions}SELECT * FROM (\n{statement}\n)"
