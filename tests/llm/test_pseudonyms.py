"""Tests for PII pseudonymization. All keys, numbers, dates and addresses are synthetic."""

import re
from datetime import date, datetime

import pytest

from stockpot.llm.feistel import FeistelCipher
from stockpot.llm.jobs import pseudonymize_documents
from stockpot.llm.pseudonyms import derive_corpus_key, pseudonymize, pseudonymize_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

KEY = b"made-up key"
CIPHER = FeistelCipher(KEY)
PII_SAMPLES = {
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "+1 (555) 555-0134": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.77": "ip_address",
    "Jo.Cook+7@mail.example.com": "email",
    "1984-02-29": "date",
    "31.12.1999": "date",
}


def replaced(text: str, cipher: FeistelCipher = CIPHER) -> str:
    return pseudonymize_text(text, cipher)[0]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_permutes_any_range(size):
    assert sorted(
        CIPHER.permute(number, size, "tweak") for number in range(size)
    ) == list(range(size))


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_pseudonym_is_valid_format_preserving_and_key_dependent(value, kind):
    text, spans = pseudonymize_text(f"🍲 See {value}.", CIPHER)
    assert spans == [(kind, 6, 6 + len(value))]
    assert value not in text
    assert shape(text) == shape(f"🍲 See {value}.")
    assert pseudonymize_text(text, CIPHER)[1] == spans
    assert replaced(value) != replaced(value, FeistelCipher(b"another key"))


@pytest.mark.parametrize(
    "text",
    [
        "4111 1111 1111 1112",
        "DE88370400440532013000",
        "666-45-6789",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "v4.0",
    ],
)
def test_invalid_pii_candidates_are_unchanged(text):
    assert pseudonymize_text(text, CIPHER) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert replaced("4111-1111-1111-1111").replace("-", "") == replaced(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", replaced("+1 (555) 555-0134")) == "1" + replaced(
        "555.555.0134"
    ).replace(".", "")
    assert replaced("JO@EXAMPLE.COM") == replaced("jo@example.com").upper()
    date_formats = [
        "%Y-%m-%d",
        "%Y-%m-%dT00:00",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %b %Y",
    ]
    assert (
        len(
            {
                datetime.strptime(replaced(date(2001, 9, 3).strftime(fmt)), fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_different_values_get_different_pseudonyms():
    addresses = [f"10.{a}.{b}.1" for a in range(0, 256, 9) for b in range(0, 256, 5)]
    assert len(set(map(replaced, addresses))) == len(addresses)


def test_detects_adjacent_values_and_adjusts_spans_for_length_changes():
    text, spans = pseudonymize_text(
        "4111111111111112 4111111111111111 1 May 2020, BE68 5390 0754 7034 EUR", CIPHER
    )
    pii_values = ["4111111111111111", "1 May 2020", "BE68 5390 0754 7034"]
    assert [text[start:end] for _, start, end in spans] == list(
        map(replaced, pii_values)
    )
    assert re.fullmatch("4111111111111112 .* EUR", text)


def test_preserves_other_columns_and_maps_equal_values_to_same_pseudonym(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a 192.0.2.77",
        "a 192.0.2.77",
        "1" * 200_000 + " 192.0.2.77",
    ]
    result_df = pseudonymize(
        with_conflicting_columns(
            make_df(spark, [(None, text) for text in texts]), "Pseudonyms", "kind"
        ),
        KEY,
    )
    expected_texts = [
        text and text.replace("192.0.2.77", replaced("192.0.2.77")) for text in texts
    ]
    expected_rows = [
        (new, int(new != old), "mine") for old, new in zip(texts, expected_texts)
    ]
    assert_same_rows(
        result_df.selectExpr("text", "size(pseudonyms)", "kind"), expected_rows
    )


def test_derived_key_depends_on_content_but_not_row_order(spark):
    keys = [
        derive_corpus_key(make_df(spark, enumerate(texts)))
        for texts in (["a", "b", None], ["b", "a"], ["a", "c"])
    ]
    assert keys[0] == keys[1] != keys[2]


def test_job_replaces_emails_ips_and_phone_numbers_and_preserves_other_documents(
    spark, medium_tables, tmp_path
):
    original_texts = dict(
        query_corpus(medium_tables, "SELECT doc_id, text FROM documents")
    )
    n_pii_values = 0
    for row in pseudonymize_documents(spark, medium_tables).collect():
        pii_values = re.findall(
            r"\w+@[\w.]+\w|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+",
            original_texts[row.doc_id],
        )
        n_pii_values += len(pii_values)
        assert not any(value in row.text for value in pii_values)
        assert (row.text == original_texts[row.doc_id]) == (row.n_pseudonyms == 0)
    assert n_pii_values > 20
    assert pseudonymize_documents(spark, write_corpus(tmp_path)).collect() == []
