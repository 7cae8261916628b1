"""Strict JSON parsing that preserves the original text of numbers.

Spark's parser stops after the first value and ignores trailing content. Each input is therefore parsed as the first
element of a two-element array. The second is a random sentinel, which is only reached after exactly one complete value.

The parser also reads unquoted fractional numbers as doubles, so numbers are quoted before parsing.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = uuid4().hex

# Each match is anchored to the end of the previous one, so digits inside a string are never matched as a number.
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
_NEXT_FRACTION = rf'\G((?:[^"\d-]++|"{_STRING_BODY}"|\d++(?![.eE]))*+){_NUMBER}'
_NEXT_STRING_OR_NUMBER = rf'\G([^"\d-]*+)(?:"({_STRING_BODY})"|{_NUMBER})'

_OBJECT_SCHEMA = "map<string,string>"


def _parse_complete_json(text: Column, schema: str, sentinel_template: str) -> Column:
    sentinel = sentinel_template % f'"{_SENTINEL}"'
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(parsed),
        lambda pair: F.when(F.to_json(F.get(pair, 1)) == sentinel, F.get(pair, 0)),
    )[0]


def parse_document(text: ColumnOrName, schema: str, sentinel_template: str) -> Column:
    """Parse `text` with `schema`, whose leaves are strings. Return null unless it is complete JSON of that schema.

    `sentinel_template` is the compact JSON of any value of that schema, with `%s` in place of one of its strings.
    """
    return _parse_complete_json(
        F.regexp_replace(text, _NEXT_FRACTION, '$1"$2"'), schema, sentinel_template
    )


def parse_object(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map, or return null for any other input. Read it with the accessors below.

    Values are tagged with their JSON type: strings get a `|` prefix and numbers get a `|` suffix.
    """
    return _parse_complete_json(
        F.regexp_replace(text, _NEXT_STRING_OR_NUMBER, '$1"$3|$2"'),
        _OBJECT_SCHEMA,
        '{"mark":%s}',
    )


def has_member(parsed: Column, key: str) -> Column:
    """Check whether the object contains the case-sensitive `key`, even if its value is JSON null."""
    return F.map_contains_key(parsed, f"|{key}")


def get_member(parsed: Column, key: str) -> Column:
    """Return the last value for the case-sensitive `key`, or null if it is missing or JSON null."""
    entries = F.filter(F.map_entries(parsed), lambda entry: entry["key"] == f"|{key}")
    return F.try_element_at(entries, F.lit(-1))["value"]


def as_object(value: Column) -> Column:
    """Return `value` as a map, or null if it is not a JSON object."""
    return F.when(value.startswith("{"), F.from_json(value, _OBJECT_SCHEMA))


def as_string(value: Column) -> Column:
    """Return `value` as a string, or null if it is not a JSON string."""
    return F.when(value.startswith("|"), F.substr(value, F.lit(2)))


def as_boolean(value: Column) -> Column:
    """Return `value` as a boolean, or null if it is not a JSON boolean."""
    return F.when(value == "true", True).when(value == "false", False)


def as_number_text(value: Column) -> Column:
    """Return the text of a JSON number or string, or null for any other type."""
    return F.coalesce(
        as_string(value), F.when(value.endswith("|"), F.substring_index(value, "|", 1))
    )
