import html
import html.entities
import random

from pyspark.sql.functions import col

from stockpot.functions.text import (
    clean_text,
    decode_html,
    fingerprint,
    contains_whole_word,
    site,
    split_text_lines,
    parse_yield_amount,
)
from tests.support import evaluate


def assert_decodes_like_python(spark, texts):
    assert evaluate(spark, decode_html, texts) == {
        text: html.unescape(text) for text in texts
    }


def test_decodes_all_named_entities(spark):
    names = html.entities.html5
    assert_decodes_like_python(
        spark,
        [f"a&{name}b &{name.rstrip(';')} &{name.rstrip(';')}x;" for name in names],
    )


def test_decodes_numeric_entities_around_boundaries(spark):
    boundaries = [
        0xD800,
        0xE000,
        0xFDD0,
        0xFDF0,
        0xFEFF,
        0x10000,
        0x1F372,
        0x20000,
        0x110000,
        2**32,
        10**30,
    ]
    code_points = [
        *range(300),
        *(boundary + offset for boundary in boundaries for offset in range(-3, 2)),
    ]
    assert_decodes_like_python(
        spark, [f"&#{n};|&#000000000{n}|&#x{n:x};|&#X{n:X}g" for n in code_points]
    )


def test_decodes_fuzzed_entities(spark):
    # Synthetic, deliberately malformed input.
    fragments = [
        *"&&&&##;; \n<xX019aF",
        "amp",
        "not",
        "in",
        "lt",
        "deg",
        "é",
        "🍲",
        "'",
        "\\",
        "$",
    ]
    rng = random.Random(1)
    assert_decodes_like_python(
        spark,
        ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)],
    )


def test_decodes_oversized_numeric_entity_as_replacement_character(spark):
    assert list(evaluate(spark, decode_html, ["&#" + "9" * 5000 + ";"]).values()) == [
        "\N{REPLACEMENT CHARACTER}"
    ]


def test_clean_text_trims_removes_space_runs_lowercases_then_decodes_once(spark):
    expected = {
        "  a  b\t c \n": "ab\t c \n",
        "&Eacute;&amp;amp;&nbsp;x": "é&amp;\N{NO-BREAK SPACE}x",
        "&#66;&#146;&#32;": "B’ ",
        "&am  p;": "&",
        "&nbsp;": "\N{NO-BREAK SPACE}",
        "ΟΔΟΣ İ ẞ": "ΟΔΟΣ İ ẞ".lower(),
        "X" * 50_000 + "&LT": "x" * 50_000 + "<",
    }
    assert evaluate(spark, clean_text, expected) == expected


def test_clean_text_returns_null_for_empty_result(spark):
    texts = [None, "", "   ", " &#1; "]
    assert evaluate(spark, clean_text, texts) == dict.fromkeys(texts)


def test_clean_text_preserves_word_boundaries_when_join_words_is_false(spark):
    assert evaluate(
        spark, lambda text: clean_text(text, join_words=False), [" A   B "]
    ) == {" A   B ": "a b"}


def test_whole_words_are_matched_literally(spark):
    expected = {
        "2no. 7 (dry)!": True,
        "éno. 7 (dry)": False,
        "nox 7 (dry)": False,
        None: None,
    }
    assert (
        evaluate(
            spark, lambda text: contains_whole_word(col(text), "No. 7 (dry)"), expected
        )
        == expected
    )


def test_split_text_lines_trims_only_spaces_and_tabs(spark):
    expected = {
        " a b\t\r\n\n \nc\rc": ["a b", "c", "c"],
        "\N{NO-BREAK SPACE}": ["\N{NO-BREAK SPACE}"],
        None: [],
    }
    assert (
        evaluate(spark, lambda text: split_text_lines(col(text)), expected) == expected
    )


def test_parse_yield_amount_returns_first_number_if_in_range(spark):
    expected = {
        "serves 4-6": 4,
        "00009999": 9999,
        "10000 or 2": 0,
        "0 or 2": 0,
        "a few": 0,
        None: 0,
    }
    assert (
        evaluate(spark, lambda text: parse_yield_amount(col(text)), expected)
        == expected
    )


def test_site_extracts_host_and_strips_one_www_prefix(spark):
    expected = {
        "HTTPS://WWW.A.example:80/x": "a.example",
        "http://www.www.a.example?x": "www.a.example",
    }
    expected |= dict.fromkeys(
        ["http://www./x", "ftp://a.example", " http://a.example", None], "unknown"
    )
    assert evaluate(spark, site, expected) == expected


def test_fingerprint_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs_df = spark.sql(
        "VALUES ('ab', ''), ('a', 'b'), ('ab', NULL), (NULL, 'ab'), ('-', 'ab'), ('2:ab', NULL)"
    )
    assert pairs_df.select(fingerprint(*pairs_df.columns)).distinct().count() == 6
