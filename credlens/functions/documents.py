"""Strict JSON parsing with Spark's built-in parser.

``from_json`` alone is too permissive for validation: it ignores content after the first value and
does not distinguish strings from the JSON text of other values. ``parse_json_object`` handles the
first problem and ``tag_strings`` the second, so typical documents never pass through Python. A
rejected document may only have hit a parser limit; ``exact_json`` is the authoritative fallback.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    trim,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Prefix that ``tag_strings`` adds to every string, including keys.
STRING_TAG = "s"

# Randomized so that a document cannot spoof its parsing envelope.
_SENTINEL = f"seal_{uuid4().hex}"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
    "maxStringLen": str(2**31 - 1),
}

# Maps the first character of a tagged value to its JSON type. Anything else is a number.
_TYPE_BY_INITIAL = {
    STRING_TAG: "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(content.cast("string"))


def parse_json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse text that should contain exactly one JSON object.

    The text is wrapped in an array with a sentinel as the second element. Trailing content either
    makes the array invalid or displaces the sentinel. Inspect the result with
    ``get_parsed_value`` and ``conforms_to_schema``.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema.fields, StructField(_SENTINEL, StringType())])
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(schema)).add("rejected", StringType())
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    return from_json(wrapped_json, envelope_schema, _STRICT_OPTIONS)


def get_parsed_value(envelope: Column) -> Column:
    """Return the object parsed by ``parse_json_object``, omitting values of the wrong type."""
    return get(envelope[_SENTINEL], 0)


def get_parsed_fields(envelope: Column) -> Column:
    """Return the struct parsed by ``parse_json_object`` without the sentinel field."""
    return get_parsed_value(envelope).dropFields(_SENTINEL)


def conforms_to_schema(envelope: Column) -> Column:
    """Return whether ``parse_json_object`` parsed exactly one object that matches the schema."""
    is_valid = (
        envelope["rejected"].isNull()
        & get_parsed_value(envelope).isNotNull()
        & get(envelope[_SENTINEL], 1)[_SENTINEL].isNotNull()
    )
    return coalesce(is_valid, lit(False))


def may_alter_numbers(text: Column) -> Column:
    """Return whether the JSON may contain a fraction, exponent or -0, which Spark would rewrite."""
    return text.rlike(r"[\[,:]\s*+(?:-0|-?[0-9]++[.eE])")


def deduplicate_map_entries(map_col: Column) -> Column:
    """Return a parsed JSON map's entries, keeping the last occurrence of each duplicate key."""
    keys = map_keys(map_col)
    entries = transform(
        map_entries(map_col),
        lambda entry, index: struct(
            entry["key"].alias("key"),
            index.alias("place"),
            entry["value"].alias("value"),
        ),
    )
    sorted_entries = sort_array(entries)
    last_per_key = zip_with(
        sorted_entries,
        F.slice(sorted_entries, 2, size(keys)),
        lambda entry, next_entry: when(
            ~entry["key"].eqNullSafe(next_entry["key"]), entry
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, array_compact(last_per_key)).otherwise(entries)


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string with ``STRING_TAG``. Valid JSON stays valid."""
    return regexp_replace(text, r'(?s)"((?:[^"\\]++|\\.)*+"?)', f'"{STRING_TAG}$1')


def strip_string_tag(tagged: Column) -> Column:
    """Remove the ``STRING_TAG`` prefix from a tagged key or string value."""
    return substr(tagged, lit(len(STRING_TAG) + 1))


def json_type(tagged: Column) -> Column:
    """Return the JSON type of a value parsed as a string from a tagged document."""
    type_expr = when(tagged.isNull(), "null")
    for prefix, type_name in _TYPE_BY_INITIAL.items():
        type_expr = type_expr.when(tagged.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def tagged_type_prefix(value: str) -> str:
    """Return the prefix that ``json_type`` uses to identify a serialized value's type."""
    return STRING_TAG if value.startswith('"') else value[0]


def parse_integer_id(text: Column) -> Column:
    """Parse ASCII digits with optional sign and spaces as a 64-bit integer; null if invalid."""
    return when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), trim(text).try_cast("long"))


def calendar_day(text: Column) -> Column:
    """Parse a strict year-month-day string with optional zero padding; null if invalid."""
    matches_format = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return when(matches_format, text.try_cast("date"))
