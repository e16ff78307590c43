"""A strict ``from_json`` that is nearly as fast as the permissive built-in."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    exists,
    forall,
    lit,
    map_from_entries,
    map_keys,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from motionlake.functions import json_tokens as J
from motionlake.functions.columns import any_of, let


def from_json_strict(text: Column, schema: StructType) -> Column:
    """Parse text that is exactly one complete JSON object; return null for any other input.

    A field with a type mismatch is null, as is a map with a mismatched entry. Duplicate keys resolve
    to the last value. NaN and Infinity are numbers only when unquoted. Input without these edge
    cases gives the same result with the plain parser, so it skips tokenization.
    """
    fast_path = let(
        J.parse_object_strict(text, schema),
        lambda x: when(~_has_duplicate_keys(x, schema), x),
    )
    tokens = J.parse_object(text, _to_token_schema(schema))
    return coalesce(fast_path, let(tokens, lambda parsed: _cast_tokens(parsed, schema)))


def _has_duplicate_keys(value: Column, data_type: DataType) -> Column:
    """Return whether any map in a parsed value has duplicate keys."""
    if isinstance(data_type, StructType):
        return any_of(
            _has_duplicate_keys(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda x: _has_duplicate_keys(x, data_type.elementType)
        ).eqNullSafe(True)
    if isinstance(data_type, MapType):
        return (size(array_distinct(map_keys(value))) < size(value)).eqNullSafe(True)
    return lit(False)


def _to_token_schema(data_type: DataType) -> DataType:
    """Convert a schema to its equivalent for tagged JSON, with tokens as the leaf types."""
    if isinstance(data_type, StructType):
        return J.object_type(
            **{field.name: _to_token_schema(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_token_schema(data_type.elementType))
    return J.MEMBERS if isinstance(data_type, MapType) else J.TOKEN


def _cast_tokens(value: Column, data_type: DataType) -> Column:
    """Recursively cast nested tokens to ``data_type``."""
    if isinstance(data_type, StructType):
        fields = [
            _cast_tokens(value[J.key(f.name)], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _cast_tokens(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return let(
            J.deduplicate_members(value),
            lambda entries: _cast_map_entries(entries, data_type.valueType),
        )
    if isinstance(data_type, StringType):
        return J.as_text(value)
    return (
        J.as_long(value)
        if isinstance(data_type, LongType)
        else J.as_double(value).cast(data_type)
    )


def _cast_map_entries(entries: Column, value_type: DataType) -> Column:
    def is_castable(entry: Column) -> Column:
        return (
            entry["value"].isNull()
            | _cast_tokens(entry["value"], value_type).isNotNull()
        )

    def cast_entry(entry: Column) -> Column:
        return struct(
            J.as_string(entry["key"]), _cast_tokens(entry["value"], value_type)
        )

    return when(
        forall(entries, is_castable), map_from_entries(transform(entries, cast_entry))
    )
