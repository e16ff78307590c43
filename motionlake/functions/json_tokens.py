"""Strict, type-preserving parsing of untrusted JSON using only built-in functions.

On its own, ``from_json`` ignores text after the first value, returns partial results for truncated
documents, and cannot distinguish the string ``"8"`` from the number ``8``. Variants reject duplicate
keys and rewrite numbers. The text is therefore *tagged* first: a space is inserted after every quote
that delimits a string. After a closing quote it is just whitespace; after an opening quote it
becomes the string's first character. Any value then parsed as a ``STRING`` is a *token*, whose first
character identifies its JSON type::

    JSON     "8"     8      true     {"a": 1}     [1]     NaN
    token    ' 8'    '8'    'true'   '{" a":1}'   '[1]'   '"NaN"'

A missing or null member yields a null token. To verify that the text is one complete value, it is
parsed as the first element of an array whose second element is an untagged sentinel, which tagged
text cannot contain. Duplicate keys resolve to the last value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    concat_ws,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from motionlake.functions.columns import let

TOKEN = StringType()
MEMBERS = MapType(StringType(), TOKEN)

EMPTY_STRING = _TAG = " "
_WHITE_SPACE = " \t\r\n"
_STRICT = {"allowSingleQuotes": "false"}
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def key(name: str) -> str:
    """Return an object key as it appears after tagging."""
    return _TAG + name


def object_type(**members: DataType) -> StructType:
    """Build the schema for reading the given members from an object token."""
    return StructType(
        [StructField(key(name), data_type) for name, data_type in members.items()]
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only JSON whitespace."""
    return text.rlike(rf"\A[{_WHITE_SPACE}]*\z")


def document(text: Column) -> Column:
    """Tokenize text that is exactly one complete JSON value; return null otherwise."""
    return let(
        _tag_strings(text),
        lambda t: when(is_object(t), _complete_object_or_null(t)).otherwise(
            _parse_complete_value(t)
        ),
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse one complete JSON object with an ``object_type`` schema; return null for other input.

    Type mismatches are tolerated, but need a second pass to distinguish them from malformed JSON.
    """

    def parse_tagged(tagged: Column) -> Column:
        fallback = parse_nested(_complete_object_or_null(tagged), schema)
        return coalesce(parse_object_strict(tagged, schema), fallback)

    return let(
        _tag_strings(text), lambda tagged: when(is_object(tagged), parse_tagged(tagged))
    )


def parse_object_strict(text: Column, schema: StructType) -> Column:
    """Parse an object in one pass; return null if it is incomplete, violates the schema or has NaN.

    The text need not be tagged: the sentinel is the text's own hash, which it cannot contain either.
    """
    sentinel_schema = StructType([*schema.fields, StructField("end", LongType())])
    wrapper_schema = (
        StructType().add("pair", ArrayType(sentinel_schema)).add("error", StringType())
    )
    options = _STRICT | {
        "columnNameOfCorruptRecord": "error",
        "allowNonNumericNumbers": "false",
    }
    sentinel = xxhash64(text)
    wrapped = concat(lit('{"pair":['), text, lit(',{"end":'), sentinel, lit("}]}"))

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed["error"].isNull() & (
            get(parsed["pair"], 1)["end"] == sentinel
        )
        return when(is_valid, parsed["pair"][0].dropFields("end"))

    return let(from_json(wrapped, wrapper_schema, options), unwrap_if_valid)


def parse(token: Column, schema: ArrayType | MapType | StructType | str) -> Column:
    """Parse an object or array token. A type mismatch nulls only the affected member."""
    return from_json(token, schema, _STRICT)


def parse_nested(token: Column, schema: DataType) -> Column:
    """Parse a token into nested tokens, one level at a time; return null on a type mismatch.

    ``parse`` would keep an earlier value of a duplicate key when the last one has the wrong type.
    """

    def parse_members(members: Column) -> Column:
        fields = [
            parse_nested(members[f.name], f.dataType).alias(f.name) for f in schema
        ]
        return when(members.isNotNull(), struct(*fields))

    def parse_top_level(
        is_expected_type: Callable[[Column], Column], shallow_schema: DataType
    ) -> Column:
        return let(
            token,
            lambda bound: when(is_expected_type(bound), parse(bound, shallow_schema)),
        )

    if isinstance(schema, StructType):
        shallow_schema = StructType(
            [StructField(field.name, TOKEN) for field in schema]
        )
        return let(parse_top_level(is_object, shallow_schema), parse_members)
    if isinstance(schema, ArrayType):
        elements = parse_top_level(is_array, ArrayType(TOKEN))
        return transform(
            elements, lambda element: parse_nested(element, schema.elementType)
        )
    return parse_top_level(is_object, MEMBERS) if isinstance(schema, MapType) else token


def is_object(token: Column) -> Column:
    """Return whether the token is a JSON object."""
    return token.startswith("{")


def is_array(token: Column) -> Column:
    """Return whether the token is a JSON array."""
    return token.startswith("[")


def kind(token: Column) -> Column:
    """Return the token's JSON type: 'null', 'string', 'object', 'array', 'boolean' or 'number'."""
    return (
        when(token.isNull() | (token == "null"), "null")
        .when(token.startswith(_TAG), "string")
        .when(is_object(token), "object")
        .when(is_array(token), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_falsy(token: Column) -> Column:
    """Return whether the token is falsy: {}, [], null, false, "" or zero."""
    return (
        token.isin("[]", "null", "false", EMPTY_STRING)
        | token.rlike(r"^\{\s*\}")
        | as_double(token).eqNullSafe(0.0)
    )


def objects_or_null(elements: Column) -> Column:
    """Return an array of parsed objects, or null if any element was not an object."""
    return when(forall(elements, lambda element: element.isNotNull()), elements)


def deduplicate_members(members: Column) -> Column:
    """Return a parsed object's ``key``/``value`` entries, keeping the last entry for each key."""
    entries = map_entries(members)
    keys = map_keys(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def as_string(token: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(token.startswith(_TAG), substr(token, lit(2)))


def as_text(token: Column) -> Column:
    """Return the value of a JSON string, or the serialized JSON for any other type."""
    return coalesce(as_string(token), render(token))


def as_long(token: Column) -> Column:
    """Cast an unquoted integer that fits in 64 bits to long; return null otherwise."""
    return when(~token.startswith(_TAG), token.try_cast("long"))


def as_double(token: Column) -> Column:
    """Cast an unquoted number, including NaN and Infinity, to double; return null otherwise."""
    return when(
        kind(token) == "number", _replace_literal(token, '"', "").try_cast("double")
    )


def from_string(text: Column) -> Column:
    """Build a JSON string token from the given text."""
    return concat(lit(_TAG), text)


def make_object(**members: Column) -> Column:
    """Build an object token from member tokens, omitting null members."""
    pairs = [
        concat(lit(f'"{key(name)}":'), _to_literal(token))
        for name, token in members.items()
    ]
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))


def make_array(objects: Column) -> Column:
    """Build an array token from object tokens; null input yields an empty array."""
    return concat(lit("["), concat_ws(",", objects), lit("]"))


def render(token: Column) -> Column:
    """Serialize a parsed or constructed non-string token as untagged JSON."""
    text = _encode_escaped_quotes(token)
    for number in _NON_FINITE:
        text = _replace_literal(text, f'"{number}"', number)
    return _replace_literal(text, '"' + _TAG, '"')


def _tag_strings(text: Column) -> Column:
    trimmed = when(is_object(text), text).otherwise(btrim(text, lit(_WHITE_SPACE)))
    return _replace_literal(
        _encode_escaped_quotes(_escape_nonstandard_infinities(trimmed)), '"', '"' + _TAG
    )


def _complete_object_or_null(tagged: Column) -> Column:
    """Return the tagged text if it is one complete object. Members are scanned, not extracted."""
    pair = concat(lit("["), tagged, lit(',{"end":true}]'))
    return when(get(parse(pair, "array<struct<end:boolean>>"), 1)["end"], tagged)


def _parse_complete_value(tagged: Column) -> Column:
    """Return the token for tagged text that is one complete JSON value of any type."""
    return let(
        parse(concat(lit("["), tagged, lit(',"end"]')), "array<string>"),
        lambda pair: when(get(pair, 1) == "end", coalesce(pair[0], lit("null"))),
    )


def _to_literal(token: Column) -> Column:
    """Serialize a token for embedding in a tagged document."""
    escaped = btrim(to_json(array(token)), lit("[]"))
    return when(token.startswith(_TAG), escaped).otherwise(token)


def _escape_nonstandard_infinities(text: Column) -> Column:
    """Escape +INF, -INF and +Infinity so the parser accepts them only in strings, not as numbers."""
    return _replace_literal(
        _replace_literal(text, "+I", "+\\u0049"), "-INF", "-\\u0049NF"
    )


def _encode_escaped_quotes(text: Column) -> Column:
    """Unicode-escape embedded quotes and backslashes so every remaining quote delimits a string."""
    return _replace_literal(_replace_literal(text, "\\\\", "\\u005c"), '\\"', "\\u0022")


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
