"""Strict, type-aware parsing of the top-level fields of JSON lines, using Spark's built-in parser.

``from_json`` coerces any value to a string when the schema asks for one, and ignores trailing
content after the first object. Two small rewrites of each line before parsing work around both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    substr,
    try_element_at,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG_REPLACEMENT = '"s$1'

# Maps the first character of a value to its JSON type. Any other character indicates a number.
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_json_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``fields``, the ``(key, value)`` entries of ``line``; null unless it is one JSON object.

    Every string is prefixed with an ``s`` tag so that a value's first character identifies its type.
    The line is wrapped in an array, followed by a sentinel holding the line's hash. The sentinel
    parses as the second and last element only if the line contained exactly one value.
    """
    tagged = regexp_replace("line", _STRING_LITERAL_PATTERN, _STRING_TAG_REPLACEMENT)
    line_hash = xxhash64("line").cast("string")
    wrapped = concat(lit("["), tagged, lit(',{"seal":'), line_hash, lit("}]"))
    parsed_df = lines_df.withColumn(
        "parsed", from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    )
    is_valid = (array_size("parsed") == 2) & (get("parsed", 1)["seal"] == line_hash)
    fields = when(is_valid, map_entries(get("parsed", 0)))
    return parsed_df.withColumn("fields", fields).drop("parsed")


def get_field_value(fields: Column, name: str) -> Column:
    """Return the value of the last field named exactly ``name``, or null if missing or null."""
    matches = F.filter(fields, lambda field: decode_string(field["key"]) == name)
    return try_element_at(matches, lit(-1))["value"]


def deduplicate_fields(fields: Column) -> Column:
    """Deduplicate ``fields`` by key, keeping the last occurrence."""
    keys = fields["key"]

    def is_last_occurrence(field: Column, position: Column) -> Column:
        return ~array_contains(F.slice(keys, position + 2, size(keys)), field["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, fields).otherwise(F.filter(fields, is_last_occurrence))


def json_type(value: Column) -> Column:
    """Return the JSON type of ``value``: string, number, boolean, null, array or object."""
    type_expr = when(value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(value.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def decode_string(value: Column) -> Column:
    """Strip the type tag from a field name or string value."""
    return substr(value, lit(2))
