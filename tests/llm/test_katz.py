import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from stockpot.llm import katz_model, katz_training, vocabulary
from stockpot.llm.jobs import score_documents
from stockpot.llm.katz_model import KatzModel
from stockpot.llm.katz_shards import good_turing_discounts
from stockpot.llm.katz_training import train_katz
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (pair for text in texts for pair in self.in_context(text)):
            for start in range(order):
                self.followers[context[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, word_counts in self.followers.items():
            counts_of_counts[len(context)].update(word_counts.values())
        self.discounts = list(map(good_turing_discounts, counts_of_counts))
        self.seen = cache(self.seen)

    def in_context(self, text: str | None) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[pos : pos + self.order - 1]), word)
            for pos, word in enumerate(tokenize(text))
        ]

    def seen(self, context: tuple) -> tuple[dict, float]:
        counts = self.followers[context]
        discounted = {
            word: n * self.discounts[len(context)][min(n, 6)]
            for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return {word: n / total for word, n in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: object) -> float:
        probabilities, backoff_weight = self.seen(context)
        return probabilities.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text: str | None) -> tuple:
        counts, words = self.followers[()], tokenize(text)
        unigram_log_prob = sum(
            math.log10(
                (counts[word] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for word in words
        )
        katz_log_prob = sum(
            math.log10(self.probability(*pair)) for pair in self.in_context(text)
        )
        return (
            len(words),
            sum(word in counts for word in words),
            unigram_log_prob,
            katz_log_prob,
        )


def generate_zipf_texts(seed: int, n_texts: int) -> list[str]:
    rng, ranks = random.Random(seed), range(1, 3000)
    weights = [rank**-1.3 for rank in ranks]
    return [
        " ".join(
            f"W{rank}" for rank in rng.choices(ranks, weights, k=rng.randrange(80))
        )
        for _ in range(n_texts)
    ]


def test_discounts_reserve_good_turing_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 45}
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.27) / (1 - 0.27))
    assert sum(
        count * n * (1 - discounts[count]) for count, n in counts_of_counts.items()
    ) == pytest.approx(1000)


@pytest.mark.parametrize(
    "n_with_count",
    [{}, {1: 5}, {1: 2, 2: 9, 3: 9}, {1: 100, 2: 20, 3: 5, 4: 30, 5: 1, 6: 1}],
)
def test_discounts_are_between_0_and_1_for_irregular_counts(n_with_count):
    discounts = good_turing_discounts(n_with_count)
    assert discounts[1] < 1
    assert all(0 < discount <= 1 for discount in discounts)


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKatzModel(
        generate_zipf_texts(1, 60) + ["always this"] * 9, order=3
    )
    for context in [
        ("start", "start"),
        (b"w1", b"w1"),
        (b"new", b"w2"),
        (b"always", b"this"),
        (b"w1", b"new"),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.followers[()], b"new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "broadcast_words"), [(2, 10**6), (3, 10**6), (4, 20)]
)
def test_saved_model_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order, broadcast_words
):
    monkeypatch.setattr(vocabulary, "BROADCAST_WORDS", broadcast_words)
    monkeypatch.setattr(katz_training, "TOKENS_PER_SHARD", 1000)
    monkeypatch.setattr(katz_training, "_MERGE_AT", 50)
    monkeypatch.setattr(katz_model, "TEXT_BYTES_PER_TASK", 3000)
    train_texts = [
        *generate_zipf_texts(1, 300),
        *["always this"] * 9,
        *(f"hot pair {n}" for n in range(1500)),
        *EDGE_CASE_TEXTS,
    ]
    train_katz(
        with_conflicting_columns(
            make_df(spark, [(None, text) for text in train_texts]), "word", "row"
        ),
        str(tmp_path),
        order,
    )

    texts = [
        *train_texts[:40],
        *generate_zipf_texts(2, 80),
        "always that",
        "hot pair",
        *EDGE_CASE_TEXTS,
    ]
    reference = ReferenceKatzModel(train_texts, order)
    docs_df = with_conflicting_columns(
        make_df(
            spark, [*enumerate(texts, -5), (None, "no id"), (999, "w1"), (999, "w1")]
        ),
        "score",
    )
    expected = [
        (doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts, -5)
    ]
    duplicate_id_row = (999, *(2 * value for value in reference.scores("w1")))
    assert_same_rows(
        KatzModel(spark, str(tmp_path)).score(docs_df), [*expected, duplicate_id_row]
    )


@pytest.mark.parametrize(
    "docs",
    [[], [(7, "held out")], list(enumerate(generate_zipf_texts(3, 40)))],
    ids=len,
)
def test_job_excludes_held_out_documents_from_training(spark, tmp_path, docs):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in docs if not is_held_out[doc_id]], order=3
    )
    scores_by_id = {doc_id: reference.scores(text) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            is_held_out[doc_id],
            *scores[:2],
            reference.followers[()].total(),
            *scores[2:],
        )
        for doc_id, scores in scores_by_id.items()
    ]
    assert_same_rows(
        score_documents(spark, write_corpus(tmp_path, documents=docs)), expected
    )


def test_empty_model_assigns_probability_one_to_unknown_words(spark, tmp_path):
    assert_same_rows(
        train_katz(make_df(spark, []), str(tmp_path)).score(
            make_df(spark, [(1, "a b")])
        ),
        [(1, 3, 0, 0, 0)],
    )
