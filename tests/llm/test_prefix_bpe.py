import hashlib
import random
from itertools import product

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpot.llm.byte_tokens import ByteTokenizer, read_ranks
from stockpot.llm.inputs import vocabulary_path
from stockpot.llm.jobs import BYTE_VOCABULARY, round_trip_documents
from stockpot.llm.prefix_bpe import SPLIT_PATTERN, PrefixBpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.one_of(*map(st.just, [*"'relstvd 1.\né🍲\xa0", "  ", "the", "ing"])), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def bpe(ranks):
    return PrefixBpe(ranks)


@pytest.fixture(scope="module")
def merged(ranks):
    return make_reference_encoder(ranks)


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, max_examples=300, database=None)
@given(text=st.text() | EDGE_CASE_TEXT_STRATEGY)
def test_encoding_matches_tiktoken_and_round_trips(bpe, merged, text):
    assert bpe.encode(text) == bpe.ids(bpe.table(text)) == merged(text)
    assert bpe.decode([bpe.encode(text)]).to_pylist() == [text.encode()]


def test_unicode_character_classes_match_tiktoken(bpe, merged):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x34000, 7)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert bpe.encode(text) == merged(text)


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_tiktoken_with_ties_unordered_ranks_and_unreachable_tokens(
    seed,
):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token)
        for size in (2, 3, 4, 5)
        for token in product(b"ab", repeat=size)
        if rng.random() < 0.6
    ]
    rng.shuffle(multibyte_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    bpe = PrefixBpe(ranks, remembered=20)
    reference_encoder = make_reference_encoder(ranks)
    text = ""
    prefix_table = np.empty(0, "<i4")
    for letter in rng.choices("ab ", [6, 6, 1], k=400):
        text, prefix_table = bpe.edit(text, prefix_table, len(text), len(text), letter)
        assert bpe.encode(text) == bpe.ids(prefix_table) == reference_encoder(text)


@settings(deadline=None, max_examples=600, database=None)
@given(
    before=EDGE_CASE_TEXT_STRATEGY,
    old=EDGE_CASE_TEXT_STRATEGY,
    new=EDGE_CASE_TEXT_STRATEGY,
    after=EDGE_CASE_TEXT_STRATEGY,
)
def test_incremental_edit_matches_rebuilt_prefix_table(bpe, before, old, new, after):
    text = before + old + after
    edited_text, prefix_table = bpe.edit(
        text, bpe.table(text), len(before), len(before + old), new
    )
    assert edited_text == before + new + after
    assert np.array_equal(prefix_table, bpe.table(edited_text))


def test_edit_recomputes_only_nearby_prefixes(bpe, monkeypatch):
    text = f"{generate_text(1, 2000)} {'ab' * 2000}"
    recomputed_counts = []
    original_complete = bpe._complete
    prefix_table = bpe.table(text)

    def spy_complete(piece, known):
        recomputed_counts.append(len(piece) - len(known))
        return original_complete(piece, known)

    monkeypatch.setattr(bpe, "_complete", spy_complete)
    bpe.edit(text, prefix_table, 5000, 5003, "new words")
    bpe.edit(text, prefix_table, len(text), len(text), "appended")
    assert sum(recomputed_counts) < 50


def test_tokenizer_encodes_decodes_and_edits_dataframes(spark, merged):
    tokenizer = ByteTokenizer(spark, vocabulary_path(BYTE_VOCABULARY))
    texts = EDGE_CASE_TEXTS * 2
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, text) for text in texts]),
        "token_ids",
        "N_Tokens",
        "decoded",
    )
    round_trip_df = tokenizer.decode(tokenizer.encode(docs_df)).select(
        "token_ids", "n_tokens", "decoded"
    )
    assert_same_rows(
        round_trip_df,
        [
            (merged(text), len(merged(text)) // 4, (text or "").encode())
            for text in texts
        ],
    )

    prefix_tables_df = tokenizer.with_prefix_tables(docs_df)
    edited_df = tokenizer.apply_edits(
        prefix_tables_df.selectExpr(
            "*", "1 AS edit_start", "3 AS edit_end", "'é' AS replacement"
        )
    )
    append_exprs = "NULL AS edit_start", "NULL AS edit_end", "'ing' AS replacement"
    append_edits_df = edited_df.selectExpr("text", "last_tokens", *append_exprs)
    expected = [f"{(text or '')[:1]}é{(text or '')[3:]}ing" for text in texts]
    assert_same_rows(
        tokenizer.apply_edits(append_edits_df).select("text", "token_ids"),
        [(text, merged(text)) for text in expected],
    )
    assert tokenizer.encode(make_df(spark, [])).collect() == []


def test_job_digests_match_tiktoken(spark, small_tables, merged):
    expected = [
        (
            doc_id,
            len(merged(text)) // 4,
            hashlib.sha256(merged(text)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in query_corpus(
            small_tables, "SELECT doc_id, text FROM documents"
        )
    ]
    assert_same_rows(round_trip_documents(spark, small_tables), expected)
