"""Helpers for naming temporary columns and adding columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores as needed to avoid a collision with any column of ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Spark inlines a column's expression into every filter on it, unless a generator produces the
    column. Exploding a single-element array therefore prevents repeated evaluation.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = (df[f"`{name}`"] for name in df.columns if name not in columns)
    return df.select(*passthrough_cols, F.inline(F.array(values)))
