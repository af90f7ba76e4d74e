"""Cleaning, matching and value extraction for free-text fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from stockpot.functions.expressions import quoted
from stockpot.functions.html_entities import decode_entities_sql

UNKNOWN_SITE = "unknown"


def decode_html(column: str) -> Column:
    """Decode named and numeric HTML5 entities in a single pass. Unknown entities and nulls are left unchanged."""
    text = quoted(column)
    return expr(f"IF(contains({text}, '&'), {decode_entities_sql(text)}, {text})")


def clean_text(column: str, join_words: bool = True) -> Column:
    """Clean a free-text field, returning null if the result is empty.

    In order: trim leading and trailing spaces, remove runs of two or more spaces, lowercase, and
    decode HTML entities. Removing a run concatenates the adjacent words, which matches how text is
    stored in the zones. With ``join_words=False``, each run is collapsed to a single space instead.
    """
    text = quoted(column)
    collapsed = (
        f"regexp_replace(trim({text}), ' {{2,}}', '{'' if join_words else ' '}')"
    )
    normalized = f"lower(IF(contains({text}, '  '), {collapsed}, trim({text})))"
    # Use array_remove instead of nullif, which would decode the text twice.
    return expr(
        f"""CASE WHEN contains({text}, '&') THEN get(array_remove(array({decode_entities_sql(normalized)}), ''), 0)
                 WHEN trim({text}) != '' THEN {normalized} END"""
    )


def contains_keyword(cleaned_text: Column, keyword: str) -> Column:
    """Check whether cleaned text contains the lowercased keyword as a substring, so "beef" matches "beefsteak"."""
    return cleaned_text.contains(keyword.lower())


def contains_whole_word(cleaned_text: Column, keyword: str) -> Column:
    """Check whether cleaned text contains the lowercased keyword with no letter directly before or after it."""
    return cleaned_text.rlike(rf"(?<!\p{{L}}){re.escape(keyword.lower())}(?!\p{{L}})")


def split_text_lines(cleaned_text: Column) -> Column:
    """Split text into non-empty lines, trimming leading and trailing spaces and tabs."""
    line_pattern = r"[^ \t\r\n](?:[^\r\n]*[^ \t\r\n])?"
    return regexp_extract_all(coalesce(cleaned_text, lit("")), lit(line_pattern), 0)


def parse_yield_amount(cleaned_text: Column) -> Column:
    """Extract the first number in a yield (4 for "serves 4-6"), or 0 if it is missing or outside 1 to 9999."""
    digits = regexp_extract(cleaned_text, "^[^0-9]*+0*+([0-9]{1,4}+)(?![0-9])", 1)
    return concat_ws("", lit("0"), digits).cast("int")


def site(url: str = "url") -> Column:
    """Extract the lowercased host of a URL without a leading "www.", defaulting to "unknown"."""
    host = f"lower(regexp_extract({quoted(url)}, r'^(?i)https?://(?:www\\.)?([^/:?#]*)', 1))"
    return expr(f"coalesce(nullif({host}, ''), '{UNKNOWN_SITE}')")


def fingerprint(*columns: str) -> Column:
    """Hash the given columns with SHA-256, so that wide values are shuffled and compared as 32 bytes.

    Values are length-prefixed to distinguish nulls from empty strings and keep column boundaries unambiguous.
    """
    values = [f"CAST({quoted(column)} AS STRING)" for column in columns]
    length_prefixed = ", ".join(
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return expr(f"unhex(sha2(concat({length_prefixed}), 256))")
