"""Parsing, type detection and partial recovery for individual lines of the JSON feed."""

import json
import re
from collections.abc import Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    from_json,
    map_entries,
    regexp_replace,
)
from pyspark.sql.types import MapType, StringType

from stockpot.functions.expressions import quoted
from stockpot.schema import JSON_KEYS, to_ddl

CORRUPT_RECORD_COLUMN = "unreadable_text"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

FEED_SCHEMA = dict.fromkeys(JSON_KEYS.values(), "string")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_KEY_PATTERN = rf'{_WHITESPACE_PATTERN}("{_STRING_BODY_PATTERN}"){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}'
_FIRST_KEY_PATTERN = re.compile(r"[ \t]*\{" + _KEY_PATTERN)
_NEXT_KEY_PATTERN = re.compile(_WHITESPACE_PATTERN + "," + _KEY_PATTERN)


def is_blank(line: str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs, ignoring any leading byte-order mark."""
    return expr(rf"{quoted(line)} RLIKE r'\A{BYTE_ORDER_MARK}*+[ \t]*+\z'")


def strip_bom(line: str) -> Column:
    """Strip any leading byte-order mark. File readers only do this for the first line of a file."""
    return expr(f"trim(LEADING '{BYTE_ORDER_MARK}' FROM {quoted(line)})")


def parse_recipe_json(line: str, extra_keys: Sequence[str] = ()) -> Column:
    """Parse a line into a struct with the feed schema's nine string fields, plus one per extra key.

    Non-string values are kept as JSON text. If the line is not a JSON object, its raw text
    is stored in the ``CORRUPT_RECORD_COLUMN`` field. Whitespace-only lines return null.
    """
    options = {
        **_STRICT_JSON_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return from_json(
        line,
        to_ddl(
            FEED_SCHEMA | dict.fromkeys([*extra_keys, CORRUPT_RECORD_COLUMN], "string")
        ),
        options,
    )


def raw_value_sql(value: str, key: str, line: str) -> str:
    """Build SQL that recovers a number's original text from the line. Any other parsed ``value`` is unchanged.

    The parser reads fractions and exponents as doubles, so 1e3 becomes 1000.0 and 1e400 becomes "Infinity".
    """
    is_double = rf"""octet_length({value}) < 26 AND {value} RLIKE r'\A(?:-?\d++\.[\dE-]++|"-?Infinity")\z'"""
    numbers = rf"""regexp_extract_all({quoted(line)}, r'"{key}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(-?\d[\d.eE+-]*+)', 1)"""
    matches = f"""filter({numbers}, number -> try_cast(number AS DOUBLE) = try_cast(btrim({value}, '"') AS DOUBLE))"""
    return f"IF({is_double}, coalesce(try_element_at({matches}, -1), {value}), {value})"


def mask_string_values(line: str) -> Column:
    """Replace a line's string values with empty strings, preserving its keys, value types and syntax errors."""
    string_pattern = f'("){_STRING_BODY_PATTERN}(")'
    member_pattern = f'("{_STRING_BODY_PATTERN}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN})(?:{string_pattern})?'
    return regexp_replace(
        strip_bom(line), f"{member_pattern}|{string_pattern}", "$1$2$3$4$5"
    )


def extract_top_level_members(line: str) -> Column:
    """Return top-level ``key``/``value`` pairs, including duplicate keys, or null if the line is not a JSON object."""
    return map_entries(from_json(line, "map<string, string>", _STRICT_JSON_OPTIONS))


def deduplicate_members(members_col: str) -> Column:
    """Deduplicate JSON members by key, keeping the last occurrence."""
    members = quoted(members_col)
    keys = f"{quoted(members_col)}.key"
    is_last = f"NOT array_contains(slice({keys}, place + 2, size({keys})), member.key)"
    return expr(
        f"IF(array_distinct({keys}) = {keys}, {members}, filter({members}, (member, place) -> {is_last}))"
    )


def json_type(value_col: str) -> Column:
    """Infer a value's JSON type from its first character. The line must be masked with ``mask_string_values``."""
    return expr(f"""CASE coalesce(left({quoted(value_col)}, 1), 'n')
                WHEN '' THEN 'string' WHEN 'n' THEN 'null' WHEN '[' THEN 'array' WHEN '{{' THEN 'object'
                WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END""")


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _extract_intact_strings(
    line: str, decoder: json.JSONDecoder
) -> list[tuple[str, bytes]]:
    members = {}
    key_match = _FIRST_KEY_PATTERN.match(line)
    with suppress(ValueError, RecursionError):
        while key_match:
            key = decoder.decode(key_match.group(1))
            value, end = decoder.raw_decode(line, key_match.end())
            if key in FEED_SCHEMA and isinstance(value, str):
                members[key] = value.encode(errors="replace")
            key_match = _NEXT_KEY_PATTERN.match(line, end)
    return list(members.items())


def _salvage_batch(lines: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    members = [
        _extract_intact_strings(line or "", decoder) for line in lines.to_pylist()
    ]
    return pa.array(members, pa.map_(pa.string(), pa.string()))


def intact_fields(line: str) -> Column:
    """Return a map of the recipe string fields that parse completely before the line's first syntax error."""
    return arrow_udf(_salvage_batch, MapType(StringType(), StringType()))(line)
