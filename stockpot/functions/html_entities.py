"""HTML5 entity decoding with built-in expressions, so that data stays in the JVM.

The text is tokenized, entity tokens are decoded, and the tokens are concatenated again.
Results match Python's ``html.unescape``, whose tables are used to build the lookups.
"""

import html
import zlib
from functools import cache
from html.entities import html5

from stockpot.functions.expressions import quote_sql_string

# Eight significant digits already exceed the maximum Unicode code point.
_NUMERIC_ENTITY_PATTERN = "^&#[xX]?0*([0-9a-fA-F]{1,8})"
_NAME_BUCKETS = 128
# Does not occur in any entity name or decoded value.
_BUCKET_SEPARATOR = "~"


def decode_entities_sql(text_sql: str) -> str:
    """Build SQL that decodes each entity in the expression ``text_sql`` once. Unknown entities are left unchanged."""
    tokens = f"regexp_extract_all({text_sql}, '{_token_pattern()}', 0)"
    return f"array_join(transform({tokens}, token -> {_decode_token_sql()}), '')"


@cache
def _token_pattern() -> str:
    """Build a regex that matches a run of plain text, an entity or a bare ampersand."""
    # Legacy entities need no semicolon, so "&notable;" is "&not" plus text, while "&notin;" is a separate entity.
    legacy_names = tuple(name for name in html5 if not name.endswith(";"))
    ambiguous_names = [
        name
        for name in html5
        if name.startswith(legacy_names) and name.rstrip(";") not in legacy_names
    ]
    name_pattern = (
        f"{'|'.join(ambiguous_names)}|(?:{'|'.join(legacy_names)});?|[A-Za-z0-9]+;"
    )
    return f"[^&]+|&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|(?=[A-Za-z])(?:{name_pattern}))?"


@cache
def _decode_token_sql() -> str:
    code_point = f"bigint(conv(regexp_extract(token, '{_NUMERIC_ENTITY_PATTERN}', 1), IF(substr(token, 3, 1) > '9', 16, 10), 10))"
    return f"""CASE WHEN NOT startswith(token, '&') OR token = '&' THEN token
                    WHEN startswith(token, '&#') THEN transform(array({code_point}), code -> {_decode_code_point_sql()})[0]
                    ELSE {_decode_named_entity_sql()} END"""


def _decode_named_entity_sql() -> str:
    """Build SQL that decodes the named entity in ``token``, or returns the token if it is unknown.

    The 2,231 names are hash-bucketed by CRC32 into short strings of the form "&lt;=< &gt;=> ". A Spark map
    would need a linear scan per lookup and is much slower to send to tasks.
    """
    buckets = [""] * _NAME_BUCKETS
    for name, text in html5.items():
        buckets[zlib.crc32(f"&{name}".encode()) % _NAME_BUCKETS] += f"&{name}={text} "
    all_buckets = f"split({quote_sql_string(_BUCKET_SEPARATOR.join(buckets))}, '{_BUCKET_SEPARATOR}')"
    entries = f"concat(token, '=', token, ' ', {all_buckets}[int(crc32(token) % {_NAME_BUCKETS})])"
    return (
        f"substring_index(substring_index({entries}, concat(token, '='), -1), ' ', 1)"
    )


def _decode_code_point_sql() -> str:
    """Build SQL that decodes ``code``. Controls and noncharacters are dropped; invalid code points become U+FFFD."""
    control_codes = ", ".join(
        str(code) for code in range(128) if not html.unescape(f"&#{code};")
    )
    windows_1252 = quote_sql_string(
        "".join(html.unescape(f"&#{code};") for code in range(128, 160))
    )
    return f"""CASE WHEN code = 0 OR code > {0x10FFFF} OR code >= {0xD800} AND code <= {0xDFFF}
                        THEN '\N{REPLACEMENT CHARACTER}'
                    WHEN code IN ({control_codes}) OR code >= {0xFDD0} AND code <= {0xFDEF} OR code % {0x10000} >= {0xFFFE}
                        THEN ''
                    WHEN code >= 128 AND code < 160 THEN substr({windows_1252}, int(code) - 127, 1)
                    ELSE decode(unhex(concat('0000FEFF', lpad(hex(code), 8, '0'))), 'UTF-32') END"""
