"""Lenient casts that return null for unconvertible values, regardless of the source type."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
)

from squadlake.functions import variants


def lenient_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Casts ``value`` from type ``source`` to a string, double or integer type.

    Numeric targets accept numbers and plain decimal strings; integers truncate toward zero. Any
    other input, or an out-of-range value, becomes null.
    """
    if source == target:
        return value
    if isinstance(source, (StructType, ArrayType, MapType)):
        value = F.to_variant_object(value)
    if isinstance(target, StringType):
        return value.try_cast("string")
    if isinstance(target, DoubleType):
        return _null_if_infinite(variants.lenient_double(value.cast("variant")))
    if isinstance(source, IntegralType):
        return value.try_cast(target)
    return variants.lenient_integer(value.cast("variant"), target)


def matches_structure(actual: DataType, wanted: DataType) -> bool:
    """Checks that ``actual`` has a matching struct or array wherever ``wanted`` has one."""
    if isinstance(wanted, ArrayType):
        return isinstance(actual, ArrayType) and matches_structure(
            actual.elementType, wanted.elementType
        )
    if isinstance(wanted, StructType):
        return isinstance(actual, StructType) and all(
            matches_structure(_get_field_type(actual, field.name), field.dataType)
            for field in wanted
        )
    return True


def conform_to_type(value: Column, actual: DataType, wanted: DataType) -> Column:
    """Recursively casts ``value`` from its inferred type to ``wanted``.

    A structural mismatch nulls only the affected parts. Where documents have conflicting
    structures for a field, schema inference stores all of that field's values as JSON strings.
    """
    if isinstance(actual, NullType):
        return F.lit(None).cast(wanted)
    if not isinstance(wanted, (ArrayType, StructType)):
        is_nested = isinstance(actual, (ArrayType, StructType))
        return (F.to_variant_object(value) if is_nested else value).try_cast(wanted)
    if isinstance(actual, StringType):
        return F.try_parse_json(value).try_cast(wanted)
    if type(actual) is not type(wanted):
        return F.lit(None).cast(wanted)
    if isinstance(wanted, ArrayType):
        return F.transform(
            value, lambda x: conform_to_type(x, actual.elementType, wanted.elementType)
        )
    fields = (
        conform_to_type(
            value[field.name], _get_field_type(actual, field.name), field.dataType
        ).alias(field.name)
        for field in wanted
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def _get_field_type(schema: StructType, name: str) -> DataType:
    return schema[name].dataType if name in schema.names else NullType()


def _null_if_infinite(value: Column) -> Column:
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))
