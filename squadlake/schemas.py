"""Schemas for the input tables and medallion layers."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampType()

INGESTION_METADATA = _struct(ingested_at=_STRING, source=_STRING, team_id=_LONG)
STATS = _struct(goals=_LONG, assists=_LONG, appearances=_LONG, transfer_value=_DOUBLE)
MEMBER = _struct(
    id=_LONG,
    name=_STRING,
    age=_LONG,
    nationality=_STRING,
    position=_STRING,
    stats=STATS,
)
GROUP = _struct(type=_STRING, members=ArrayType(MEMBER))
DOCUMENT = _struct(
    _ingestion_metadata=INGESTION_METADATA,
    status=_STRING,
    response=_struct(list=_struct(squad=ArrayType(GROUP))),
)

PLAYER = _struct(
    player_id=_LONG,
    name=_STRING,
    age=_INT,
    nationality=_STRING,
    position=_STRING,
    position_group=_STRING,
    goals=_INT,
    assists=_INT,
    appearances=_INT,
    transfer_value_eur=_DOUBLE,
)
METRICS = _struct(
    performance_score=_INT,
    goals_per_game=_DOUBLE,
    assists_per_game=_DOUBLE,
    performance_rank=_INT,
    market_tier=_STRING,
)
SILVER = StructType([*PLAYER, *_struct(processed_at=_TIMESTAMP)])
GOLD = StructType([*PLAYER, *METRICS, *_struct(processed_at=_TIMESTAMP)])

TEAMS = _struct(team_id=_LONG, team_name=_STRING, league=_STRING, country=_STRING)
CALL_LOG = _struct(
    request_id=_LONG,
    team_id=_LONG,
    requested_at=_TIMESTAMP,
    logged_at=_TIMESTAMP,
    source=_STRING,
    status_code=_INT,
    error=_STRING,
    elapsed_ms=_INT,
    body=_STRING,
)
LANDED_FILES = _struct(file_id=_LONG, landed_at=_TIMESTAMP, content=_STRING)
SQUAD_DOCUMENTS = StructType([*_struct(doc_id=_LONG, loaded_at=_TIMESTAMP), *DOCUMENT])
PLAYER_SNAPSHOTS = StructType(
    [*_struct(row_id=_LONG, team_id=_LONG), *SILVER, *_struct(loaded_at=_TIMESTAMP)]
)
