import random

import pytest
from pyspark.sql.functions import col

from stockpot.operators.keywords import (
    MAX_BYTES_SETTING,
    KeywordEntry,
    Vocabulary,
    read_vocabulary,
)
from stockpot.session import temporary_setting
from tests.support import evaluate


def search(spark, method, keywords, texts):
    vocabulary = Vocabulary(KeywordEntry(*entry) for entry in enumerate(keywords))
    matches = evaluate(spark, lambda col_name: method(vocabulary, col(col_name)), texts)
    return {
        text: [vocabulary.keywords[index] for index in indices]
        for text, indices in matches.items()
    }


@pytest.mark.parametrize(
    "words", [["a", "ab", "aba", " b", "🍲b", "bb"], ["a", "a\nb"], []]
)
def test_substrings_matches_naive_search(spark, words):
    rng = random.Random(2)
    texts = [
        None,
        *("".join(rng.choices("ab 🍲\n", k=rng.randrange(20))) for _ in range(500)),
    ]
    expected = {
        text: [word for word in sorted(words) if word in (text or "")] for text in texts
    }
    assert search(spark, Vocabulary.substrings, words, texts) == expected


def test_foods_returns_most_specific_whole_word_matches(spark):
    expected = {
        "olive oil": ["olive oil"],
        "olive oil\n2oil": ["oil", "olive oil"],
        "boil éoil eggplant": [],
    }
    assert (
        search(spark, Vocabulary.foods, ["egg", "oil", "olive", "olive oil"], expected)
        == expected
    )


def test_rejects_vocabulary_exceeding_max_bytes(spark, odd_tables):
    with temporary_setting(spark, MAX_BYTES_SETTING, 100), pytest.raises(
        ValueError, match="maxBytes is 100"
    ):
        read_vocabulary(spark, odd_tables)
