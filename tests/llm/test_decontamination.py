"""Tests for benchmark decontamination. The benchmark items and their corrupted quotes are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from stockpot.llm import decontamination, qgram_search
from stockpot.llm.decontamination import drop_contaminated, find_quotes
from stockpot.llm.jobs import find_benchmark_quotes
from stockpot.llm.qgram_search import PassageIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

QUESTION = "How many eggs go into a sponge cake for twelve guests"


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text, using the full DP table."""
    characters = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for passage_char in passage:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[1:] + 1, costs[:-1] + (characters != passage_char)),
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def find_best_passages(
    items: list[str], texts: list[str], edit_percent: int, passage_chars: int
) -> dict:
    """Return the best passage's (length, edit count) per matching (text, item) pair, trying every start offset."""
    best_matches = {}
    for (text_idx, text), (item_idx, item) in product(
        enumerate(texts), enumerate(items)
    ):
        characters = np.array(list(f" {text} "))
        positions = np.arange(len(text) + 3, dtype=np.int16)
        min_length = min(passage_chars, len(item))
        candidates = []
        costs_by_start = np.zeros(
            (len(item) - min_length + 1, len(positions)), np.int16
        )
        for end, item_char in enumerate(item, 1):
            costs = costs_by_start[:end]
            costs[:, 1:] = np.minimum(
                costs[:, 1:] + 1, costs[:, :-1] + (characters != item_char)
            )
            costs[:, 0] += 1
            costs[:] = np.minimum.accumulate(costs - positions, axis=1) + positions
            passages = zip(range(end, min_length - 1, -1), costs.min(axis=1).tolist())
            candidates += [
                (length * edit_percent - 100 * n_edits, length, n_edits)
                for length, n_edits in passages
            ]
        if max(candidates)[0] >= 0:
            best_matches[text_idx, item_idx] = max(candidates)[1:]
    return best_matches


@pytest.mark.parametrize(
    ("letters", "edit_percent"),
    [("ab", 10), ("abcdefgh", 10), ("abcd", 30), ("abc", 0)],
)
def test_qgram_filter_matches_brute_force_alignment(monkeypatch, letters, edit_percent):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", 3000)
    rng = random.Random(edit_percent)

    def generate_string(length: int) -> str:
        return "".join(rng.choices(letters, k=length))

    def apply_random_edits(item: str) -> str:
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        for _ in range(len(item) * edit_percent // 100 + rng.randrange(-1, 3)):
            pos = rng.randrange(len(item))
            item = item[:pos] + generate_string(n_inserted) + item[pos + n_deleted :]
        return item

    items = [
        generate_string(length) for length in (8, 20, 21, 39, 60, 99, 150, 199)
    ] + ["ab" * 30]
    texts = [
        generate_string(rng.choice([0, 70]))
        + apply_random_edits(rng.choice(items))
        + generate_string(rng.choice([0, 9]))
        for _ in range(60)
    ]
    texts += ["", items[6][:75], items[6][75:]]
    distances = {
        (i, j): min_substring_edit_distance(item, f" {text} ")
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    }
    expected = {
        key: n_edits
        for key, n_edits in distances.items()
        if n_edits <= len(items[key[1]]) * edit_percent // 100
    }
    assert len(expected) > 15
    actual = PassageIndex(items, edit_percent, passage_chars=100, min_chars=1).search(
        texts
    )
    assert actual.keys() >= expected.keys()
    assert actual == find_best_passages(items, texts, edit_percent, passage_chars=100)


@pytest.mark.parametrize("item_chars", [150, 297, 850])
def test_finds_excerpt_at_every_offset(item_chars):
    item = generate_text(3, 300).replace(" ", "")[:item_chars]
    index = PassageIndex([item], edit_percent=10, passage_chars=100, min_chars=20)
    for length in (100, max(item_chars * 7 // 10, 100), item_chars):
        texts = [
            f"zzz{item[start : start + length]}zzz"
            for start in range(item_chars - length + 1)
        ]
        assert index.search(texts) == {
            (text_idx, 0): (length, 0) for text_idx in range(len(texts))
        }
    assert index.search([item[20:109], item[20:110]]) == {(1, 0): (100, 10)}


@pytest.mark.parametrize(
    ("letters", "edit_percent"),
    [("ab", 10), ("abcdefgh", 10), ("abcdef", 25), ("abc", 0)],
)
def test_search_matches_brute_force_for_corrupted_excerpts_at_every_offset(
    letters, edit_percent
):
    rng = random.Random(edit_percent)
    item = "".join(rng.choices(letters, k=200))
    texts = [item[:90] + "z" * gap + item[90:] for gap in range(0, 30, 4)]
    for start in range(len(item) - 25):
        text = item[start : start + rng.choice([26, 30, 35, 59, 70, 150])]
        for _ in range(len(text) * edit_percent // 100 + rng.randrange(-1, 3)):
            pos, (n_deleted, n_inserted) = rng.randrange(len(text)), rng.choice(
                [(1, 1), (1, 0), (0, 1)]
            )
            text = (
                text[:pos] + rng.choice(letters) * n_inserted + text[pos + n_deleted :]
            )
        texts.append(text)
    expected = find_best_passages([item], texts, edit_percent, passage_chars=30)
    assert 50 < len(expected) < len(texts)
    assert (
        PassageIndex([item], edit_percent, passage_chars=30, min_chars=1).search(texts)
        == expected
    )


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_finds_quotes_despite_case_punctuation_typos_and_truncation(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    long_item = generate_text(1, 90).replace(" ", "")[:300]
    items = [
        (1, f"{QUESTION}?"),
        (1, f"{QUESTION}?"),
        (None, long_item),
        (3, "same"),
        (4, None),
        (5, ""),
    ]
    contaminated_docs = [
        (1, f"{generate_text(2, 200_000)} {QUESTION.upper().replace(' ', ', ')}"),
        *[(None, QUESTION.replace("eggs", "egs").replace("twelve", "twenty"))] * 2,
        (3, long_item[90:210]),
        (30, long_item[30:170]),
    ]
    clean_docs = [
        (4, QUESTION.replace("sponge cake", "pudding")),
        *enumerate(EDGE_CASE_TEXTS, 5),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, contaminated_docs + clean_docs), "item_id"
    )
    benchmark_df = make_df(spark, items, "benchmark")
    expected = [
        (1, 1, len(QUESTION), 0),
        *[(None, 1, len(QUESTION), 4)] * 2,
        (3, None, 120, 0),
        (30, None, 140, 0),
    ]
    assert_same_rows(find_quotes(docs_df, benchmark_df), expected)
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_docs)


def test_empty_documents_or_benchmark_returns_no_quotes(spark):
    assert (
        find_quotes(
            make_df(spark, []), make_df(spark, [(1, QUESTION)], "benchmark")
        ).collect()
        == []
    )
    assert (
        find_quotes(
            make_df(spark, [(1, QUESTION)]), make_df(spark, [], "benchmark")
        ).collect()
        == []
    )


def test_job_finds_verbatim_quotes_without_false_positives(spark, medium_tables):
    verbatim_sql = "SELECT doc_id, item_id FROM documents AS d, benchmark AS b WHERE contains(lower(d.text), lower(b.text))"
    expected = query_corpus(medium_tables, verbatim_sql)
    assert len(expected) > 10
    assert_same_rows(
        find_benchmark_quotes(spark, medium_tables).select("doc_id", "item_id"),
        expected,
    )
