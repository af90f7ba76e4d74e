import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stockpot.llm import jaccard_join, shingles
from stockpot.llm.jaccard_join import drop_near_duplicates, jaccard_components
from stockpot.llm.jobs import group_similar_documents
from stockpot.llm.shingles import ShingleSets, intersection_sizes
from stockpot.sql import build_job_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    texts: list[str | None], width: int, threshold: float
) -> list[tuple[int, int]]:
    sets = [shingle_set(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    pairs = combinations([i for i in range(len(sets)) if sets[i]], 2)
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= min_similarity * len(sets[a] | sets[b])
    ]


def brute_force_clusters(
    texts: list[str | None], width: int, threshold: float
) -> list[tuple]:
    edges, labels = find_similar_pairs(texts, width, threshold), list(range(len(texts)))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingle_set(text, width)), labels[doc_id], degrees[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate dense and sparse clusters, sliding windows, phrase subsets, shared prefixes, duplicates and singletons."""
    rng = random.Random(5)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for pos in rng.choices(range(len(words)), k=n_edits):
            words[pos] = f"edit{rng.randrange(4)}"
        return " ".join(words)

    base_words = generate_text(1, 200).split()
    phrases = [generate_text(seed, 12) for seed in range(100, 109)]
    texts = [
        *(replace_random_words(generate_text(2, 200), 1) for _ in range(30)),
        *(
            replace_random_words(generate_text(3, 90), rng.randrange(5))
            for _ in range(50)
        ),
        *(" ".join(base_words[start : start + 70]) for start in range(0, 120, 3)),
        *(
            replace_random_words(
                " ".join(phrase for phrase in phrases if rng.random() < 0.8), 1
            )
            for _ in range(50)
        ),
        *(
            f"{generate_text(4, 60)} {generate_text(seed, seed % 25)}"
            for seed in range(200, 250)
        ),
        *[generate_text(5, 40)] * 30,
        *(generate_text(seed, 30) for seed in range(300, 330)),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def test_intersection_sizes_match_python_sets(monkeypatch):
    monkeypatch.setattr(shingles, "_CELLS_AT_ONCE", 5000)
    texts = [text or "" for text in generate_near_duplicate_texts()]
    left, right = (
        [shingle_set(text, 2) for text in side] for side in (texts[:200], texts[150:])
    )
    actual = intersection_sizes(
        ShingleSets.of(pa.array(texts[:200]), 2),
        ShingleSets.of(pa.array(texts[150:]), 2),
    )
    assert np.array_equal(actual, [[len(a & b) for b in right] for a in left])


@pytest.mark.parametrize(
    ("width", "threshold", "task_load", "count_links"),
    [
        (3, 0.9, 8000, True),
        (5, 0.8, 2**20, True),
        (2, 0.55, 20_000, True),
        (5, 0.8, 20_000, False),
    ],
)
def test_join_matches_all_pairs_comparison(
    spark, monkeypatch, width, threshold, task_load, count_links
):
    monkeypatch.setattr(jaccard_join, "TASK_LOAD", task_load)
    texts = generate_near_duplicate_texts()
    result_df = jaccard_components(
        make_df(spark, enumerate(texts)), width, threshold, count_links
    )
    assert_same_rows(
        result_df,
        [
            row[: 3 + count_links]
            for row in brute_force_clusters(texts, width, threshold)
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    words = generate_text(7, 14).split()
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[: n + 4]) for n in (10, 8, 6)
    )
    docs = [
        (5, ten_shingles),
        (3, eight_shingles.upper()),
        (3, eight_shingles.upper()),
        (4, six_shingles),
        (None, six_shingles),
        (6, None),
        (7, ""),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, docs), "digest", "region", "doc", "is_first", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "doc"),
        [(doc_id, "mine") for doc_id in (3, 4, None, 6, 7, 8)],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_tables):
    expected = query_corpus(medium_tables, build_job_sql(group_similar_documents))
    assert_same_rows(group_similar_documents(spark, medium_tables), expected)
