import math
from collections import Counter

import pytest

from stockpot.llm import language_id
from stockpot.llm.jobs import predict_languages
from stockpot.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

LABELLED_DOCS = [
    (1, "abba baab", "ab"),
    (2, "Baba, ab!", "ab"),
    (3, "cab cc", "c"),
    (4, "cccc", None),
    (5, "12", "digits"),
]


def ngrams(text: str) -> list[str]:
    padded = f" {text} "
    return [
        f"{padded}\0"[start : start + n] for n in (1, 2) for start in range(len(padded))
    ]


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    counts_by_language = {
        "ab": Counter(ngrams("abba baab") + ngrams("baba ab")),
        "c": Counter(ngrams("cab cc")),
    }

    def compute_expected_row(text: str) -> tuple[str, str, float]:
        joint = {}
        for (language, counts), prior in zip(
            counts_by_language.items(), (2 / 3, 1 / 3)
        ):
            likelihoods = (
                (counts[ngram] + 0.5) / (counts.total() + 0.5 * 2**17)
                for ngram in ngrams(text)
            )
            joint[language] = prior * math.prod(likelihoods) ** (1 / 2)
        return (
            text,
            max(joint, key=joint.get),
            pytest.approx(max(joint.values()) / sum(joint.values()), rel=1e-4),
        )

    model = train_language_model(
        make_df(spark, LABELLED_DOCS), longest_ngram=2, smoothing=0.5
    )
    texts = ["ab", "cc", "ca", "b c", "q"]
    predictions_df = identify_language(
        make_df(spark, enumerate(texts)).coalesce(1), model
    ).select("text", "lang_pred", "score")
    assert collect_rows(predictions_df) == list(map(compute_expected_row, texts))


def test_scores_full_text_and_only_texts_without_letters_are_undetermined(spark):
    train_docs = [
        (1, generate_text(1, 300, "abcd"), "early"),
        (2, generate_text(2, 300, "wxyz"), "late"),
    ]
    model = train_language_model(make_df(spark, train_docs))
    long_text = f"{generate_text(3, 40_000, 'abcd')} {generate_text(4, 60_000, 'wxyz')}"
    docs_df = with_conflicting_columns(
        make_df(
            spark, [(None, text, "early") for text in [*EDGE_CASE_TEXTS, long_text] * 2]
        ),
        "Score",
    )
    predictions = identify_language(docs_df, model).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS) + 2
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            0.5 <= row.score <= 1
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
        assert row.text != long_text or row.lang_pred == "late"
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("text"),
        [(row.text,) for row in predictions if row.score > 0.65],
    )


def test_tie_resolves_to_first_language_and_is_filtered_as_low_confidence(spark):
    docs_df = make_df(spark, [(1, "same", "b"), (2, "same", "a")])
    model = train_language_model(docs_df)
    assert_same_rows(
        identify_language(docs_df, model).select("lang_pred", "score"), [("a", 0.5)] * 2
    )
    assert filter_by_language_score(docs_df, model).collect() == []


@pytest.mark.parametrize("docs", [[], [(1, "no label")]])
def test_all_predictions_are_undetermined_without_labels(spark, tmp_path, docs):
    predictions_df = predict_languages(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(predictions_df, [(1, False, "und", 0)] * len(docs))


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 2**17)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(make_df(spark, LABELLED_DOCS))


def test_held_out_accuracy_exceeds_95_percent(spark, medium_tables):
    labels = dict(query_corpus(medium_tables, "SELECT doc_id, lang FROM documents"))
    held_out = predict_languages(spark, medium_tables).filter("held_out").collect()
    assert len(held_out) > 200
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.95 * len(
        held_out
    )
