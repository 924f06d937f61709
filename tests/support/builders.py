"""Builders for small test inputs, with defaults for fields that a test does not set."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from squadlake import schemas

START = datetime(2024, 8, 1, tzinfo=UTC)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_member(id: Any = 1, **overrides: Any) -> dict:
    profile = {
        "name": f"Player {id}",
        "age": 25,
        "nationality": "Norland",
        "position": "CM",
    }
    stats = {"goals": 4, "assists": 2, "appearances": 8, "transfer_value": 2e7}
    stats.update(
        {name: overrides.pop(name) for name in list(overrides) if name in stats}
    )
    return {"id": id, **profile, "stats": stats, **overrides}


def make_group(*members: Any, type: Any = "Midfield") -> dict:
    return {"type": type, "members": list(members)}


def make_document(*groups: Any) -> dict:
    return {"status": "success", "response": {"list": {"squad": list(groups)}}}


def make_snapshot_row(
    row_id: int, player_id: int, day_offset: float = 0, **overrides: Any
) -> dict:
    return {
        "row_id": row_id,
        "team_id": 1,
        "player_id": player_id,
        "name": f"Player {player_id}",
        "age": 25,
        "nationality": "Norland",
        "position": "CM",
        "position_group": "Midfield",
        "goals": 0,
        "assists": 0,
        "appearances": 10,
        "transfer_value_eur": 2e7,
        "processed_at": day(day_offset),
        "loaded_at": day(day_offset),
        **overrides,
    }


def create_snapshots_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.PLAYER_SNAPSHOTS)
