"""Strict parsing of JSON documents stored in string columns."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "lodgelens_end_of_document"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def is_json_object(text: Column | str) -> Column:
    """Check whether the entire text is a single valid JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by a sentinel, which is parsed second only if there is no trailing content.
    """
    wrapped = concat(lit("["), text, lit(f",{json.dumps({_END_MARKER: True})}]"))
    elements = from_json(
        wrapped, f"array<struct<{_END_MARKER}: boolean>>", _STRICT_JSON_OPTIONS
    )
    expected = (
        struct(lit(flag).cast("boolean").alias(_END_MARKER)) for flag in (None, True)
    )
    return elements.eqNullSafe(array(*expected))


def parse_json_object(text: Column | str, schema: DataType | str) -> Column:
    """Parse a JSON object. Truncated or malformed input yields null, not a partial result."""
    return when(is_json_object(text), from_json(text, schema, _STRICT_JSON_OPTIONS))


def object_members(text: Column | str) -> Column:
    """Return a JSON object's top-level ``(name, value)`` pairs in order, including duplicate keys.

    Values are returned as strings. JSON string values keep their opening quote, which
    ``from_json`` would otherwise strip, making "4" and 4 indistinguishable.
    """

    def to_member(entry: Column) -> Column:
        name = substr(entry["key"], lit(2))
        return struct(name.alias("name"), entry["value"].alias("value"))

    quote_prefixed = regexp_replace(text, _JSON_STRING_PATTERN, r'"\\"$1"')
    entries = map_entries(
        from_json(quote_prefixed, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    return when(is_json_object(text), transform(entries, to_member))
