"""Tests for recovering fields from malformed JSON. All inputs are synthetic."""

import json

from stockpot.functions.json_lines import intact_fields
from tests.support import evaluate


def test_recovers_only_complete_strings_at_any_truncation_offset(spark):
    members = [
        ("name", 'a "b", \\ é🍲'),
        ("image", {"url": "nested"}),
        ("extra", "x"),
        ("cookTime", 12),
        ("url", ""),
    ]
    line, end_offsets = " {", {}
    for key, value in members:
        line += f"{json.dumps(key)} : {json.dumps(value)}"
        end_offsets[key] = len(line)
        line += ", "
    expected = {
        line[:end]: {
            key: value
            for key, value in members
            if key in ("name", "url") and end_offsets[key] <= end
        }
        for end in range(len(line))
    }
    assert evaluate(spark, intact_fields, expected) == expected


def test_parsing_stops_at_first_syntax_error(spark):
    errors = ["NaN", "[1,]", "01", '"a\tb"', '"\\q"', "'x'", "tru", '"a" "b"']
    expected = {
        f'{{"name": "kept", "extra": {error}, "url": "lost"}}': {"name": "kept"}
        for error in errors
    }
    assert evaluate(spark, intact_fields, expected) == expected


def test_duplicate_key_uses_last_intact_value(spark):
    line = '{"name": "first", "n\\u0061me": "second", "name": 3, "name": "thi'
    assert evaluate(spark, intact_fields, [line]) == {line: {"name": "second"}}
