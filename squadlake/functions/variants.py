"""Type checks and conversions for JSON values stored as variants.

A SQL null represents a missing value, whereas a JSON null is a regular variant value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Matches a decimal string with an optional sign, fraction and surrounding spaces.
_DECIMAL_PATTERN = r"\A *(([+-]?\d+)(\.\d+)?) *\z"
_NUMBER, _WHOLE_PART = 1, 2


def get_path(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "variant")


def is_object(value: Column) -> Column:
    # Casting to an empty struct checks the type without copying any data.
    return value.try_cast("struct<>").isNotNull()


def array_length(value: Column) -> Column:
    """Return the number of elements, or null if the value is not an array."""
    return F.array_size(value.try_cast("array<struct<>>"))


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, number, boolean or null."""
    scalar_type_names = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    return (
        F.when(value.isNull(), None)
        .when(is_object(value), "object")
        .when(array_length(value).isNotNull(), "array")
        .otherwise(
            F.coalesce(scalar_type_names[F.schema_of_variant(value)], F.lit("number"))
        )
    )


def strict_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(is_string(value), value.try_cast("string"))


def strict_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def lenient_integer(value: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse a number or decimal string, truncating toward zero; null if invalid or out of range."""
    return _parse_number(value, _WHOLE_PART, data_type)


def lenient_double(value: Column) -> Column:
    """Parse a number or decimal string as a double; infinite on overflow, null if invalid."""
    return _parse_number(value, _NUMBER, "double")


def has_fraction(value: Column) -> Column:
    """Check whether a value accepted by `lenient_double` has a non-zero fractional part."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "BIGINT", False)
        .when(variant_type == "DOUBLE", value.try_cast("double") % 1 != 0)
        .otherwise(value.try_cast("string").rlike(r"\.\d*[1-9]"))
    )


def _parse_number(value: Column, group_index: int, data_type: DataType | str) -> Column:
    # A direct cast would accept false as 0 and "1e2" as a number, but reject "12.7" as an integer.
    needs_parsing = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    digits = F.regexp_extract(value.try_cast("string"), _DECIMAL_PATTERN, group_index)
    return F.when(needs_parsing, digits.try_cast(data_type)).otherwise(
        value.try_cast(data_type)
    )
