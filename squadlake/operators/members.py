"""Flatten squad documents into groups and typed members, without a shuffle.

Documents come either as nested columns or as a variant column named ``document``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from squadlake import schemas, session
from squadlake.functions import documents
from squadlake.functions.casts import matches_structure, lenient_cast, conform_to_type
from squadlake.operators.columns import with_columns_once

# Source path of each player column after groups and members are exploded.
PLAYER_SOURCES = {
    "player_id": "member.id",
    "name": "member.name",
    "age": "member.age",
    "nationality": "member.nationality",
    "position": "member.position",
    "position_group": "position_group",
    "goals": "member.stats.goals",
    "assists": "member.stats.assists",
    "appearances": "member.stats.appearances",
    "transfer_value_eur": "member.stats.transfer_value",
}
UNKNOWN_VALUE = 0.0

# Numeric fields stay variants so that `lenient_cast` can convert them.
_RAW_SQUAD_TYPE = """array<struct<type: string, members: array<struct<
    id: variant, name: string, age: variant, nationality: string, position: string,
    stats: struct<goals: variant, assists: variant, appearances: variant, transfer_value: variant>
>>>>"""
FIELD_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}
_RESERVED_NAMES = (
    *schemas.GOLD.names,
    "position_group_key",
    "group_index",
    "member_index",
    "member",
)


@dataclass(frozen=True)
class MemberField:
    """A further column for Silver and Gold, such as ``("minutes", "stats.minutes", "int")``.

    ``path`` leads from the member to the value, by case-sensitive keys. The value is read as
    leniently as the usual ones, and never decides whether a member is kept.
    """

    name: str
    path: str
    type: str

    def __post_init__(self) -> None:
        if not all(map(str.isidentifier, [self.name, *self.path.split(".")])):
            raise ValueError(
                f"Names and keys may hold only letters, digits and _: {self}"
            )
        if self.name.lower() in _RESERVED_NAMES:
            raise ValueError(f"The layers have a column {self.name} already")
        if self.type not in FIELD_TYPES:
            raise ValueError(
                f"Unknown type {self.type!r}; use one of {', '.join(FIELD_TYPES)}"
            )

    @property
    def column(self) -> StructField:
        return StructField(self.name, FIELD_TYPES[self.type])


Fields = Sequence[MemberField]


def squad_of(docs: DataFrame, fields: Fields = ()) -> Column:
    """Return the squad's array of groups. Non-object groups, members and stats become null."""
    squad_type = _squad_type(fields) if fields else _RAW_SQUAD_TYPE
    if "document" in docs.columns:
        session.require_utf8(docs.sparkSession)
        return documents.extract_squad(F.col("document"), squad_type)
    expected_type = StructType.fromDDL(f"list struct<squad: {squad_type}>")
    actual_type = (
        docs.schema["response"].dataType if "response" in docs.columns else NullType()
    )
    if matches_structure(actual_type, expected_type):
        return F.col(documents.SQUAD_PATH)
    session.require_utf8(docs.sparkSession)
    return conform_to_type(F.col("response"), actual_type, expected_type)["list"][
        "squad"
    ]


def explode_groups(
    docs: DataFrame,
    *passthrough_cols: str,
    keep_empty: bool = False,
    fields: Fields = (),
) -> DataFrame:
    """Return one row per group with ``passthrough_cols``, group_index, position_group and members.

    With ``keep_empty``, a null or empty array yields one row with a null index instead of no rows.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    groups = docs.select(
        *passthrough_cols, explode(squad_of(docs, fields)).alias("group_index", "group")
    )
    return groups.select(
        *passthrough_cols,
        "group_index",
        F.col("group.type").alias("position_group"),
        "group.members",
    )


def explode_members(
    docs: DataFrame,
    *passthrough_cols: str,
    keep_empty: bool = False,
    fields: Fields = (),
) -> DataFrame:
    """Return one row per member, including null members, with the raw value in ``member``."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return explode_groups(
        docs, *passthrough_cols, keep_empty=keep_empty, fields=fields
    ).select(
        *passthrough_cols,
        "group_index",
        "position_group",
        explode("members").alias("member_index", "member"),
    )


def extract_typed_members(
    docs: DataFrame,
    *passthrough_cols: str,
    keep_empty: bool = False,
    fields: Fields = (),
) -> DataFrame:
    """Add the typed player columns to the output of `explode_members`.

    Missing or uncastable values become null, except transfer values, which default to
    `UNKNOWN_VALUE`.
    """
    members = explode_members(
        docs, *passthrough_cols, keep_empty=keep_empty, fields=fields
    )
    typed_cols = {
        name: _read_field(members.schema, path, schemas.PLAYER[name].dataType)
        for name, path in PLAYER_SOURCES.items()
    }
    typed_cols["transfer_value_eur"] = F.coalesce(
        typed_cols["transfer_value_eur"], F.lit(UNKNOWN_VALUE)
    )
    for field in fields:
        path = f"member.{field.path}"
        typed_cols[field.name] = _read_field(
            members.schema, path, field.column.dataType
        )
    return with_columns_once(members, typed_cols)


def rejection_reason() -> Column:
    """Return the reason Silver rejects a row of `extract_typed_members`, or null if it is valid.

    Assists, ages and transfer values are deliberately not validated, and empty names are accepted.
    """

    def is_null_or_negative(name: str) -> Column:
        return F.coalesce(F.col(name) < 0, F.lit(True))

    return (
        F.when(F.isnull("member"), "null_member")
        .when(F.isnull("player_id"), "no_id")
        .when(F.isnull("name"), "no_name")
        .when(F.isnull("member.stats"), "no_stats")
        .when(is_null_or_negative("goals"), "bad_goals")
        .when(is_null_or_negative("appearances"), "bad_appearances")
    )


def extract_valid_members(
    docs: DataFrame, *passthrough_cols: str, fields: Fields = ()
) -> DataFrame:
    """Return the members that pass Silver validation.

    The output has ``passthrough_cols``, group and member indexes, player columns and ``fields``.
    """
    valid_members = extract_typed_members(docs, *passthrough_cols, fields=fields).where(
        rejection_reason().isNull()
    )
    extra_cols = (field.name for field in fields)
    return valid_members.select(
        *passthrough_cols, "group_index", "member_index", *PLAYER_SOURCES, *extra_cols
    )


def _squad_type(fields: Fields) -> str:
    """Return the squad's type string, extended with a variant for each new field path."""
    squad_type = DataType.fromDDL(_RAW_SQUAD_TYPE)
    for field in fields:
        current_type = squad_type.elementType["members"].dataType.elementType
        keys = field.path.split(".")
        for depth, key in enumerate(keys, start=1):
            if not isinstance(current_type, StructType):
                raise ValueError(
                    f"{field.path} leads through a value that is read as a whole"
                )
            if key not in current_type.names:
                current_type.add(
                    key, StructType() if depth < len(keys) else VariantType()
                )
            current_type = current_type[key].dataType
    return squad_type.simpleString()


def _read_field(schema: StructType, path: str, target_type: DataType) -> Column:
    """Cast the field at ``path`` to ``target_type``, or return null if it is not in the schema.

    An inferred schema omits fields that appear in no document.
    """
    source_type = schema
    for name in path.split("."):
        if not isinstance(source_type, StructType) or name not in source_type.names:
            return F.lit(None).cast(target_type)
        source_type = source_type[name].dataType
    return lenient_cast(F.col(path), source_type, target_type)
