import random
from collections import Counter

import regex
from pyspark.sql.functions import col, lit

from stockpot.llm.imatch import (
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows


def generate_corpus() -> list[str | None]:
    """Generate texts with one shared word, one unique word and 60 of 1,000 mid-frequency words, plus edge cases."""
    rng = random.Random(1)
    return [
        f"the own{n} " + " ".join(f"w{k}" for k in rng.choices(range(1000), k=60))
        for n in range(200)
    ] + EDGE_CASE_TEXTS


def test_fingerprints_match_iff_lexicon_terms_match(spark):
    texts = generate_corpus()
    base_words = texts[0].split()
    texts += [
        ", ".join(reversed(base_words)).upper(),
        " ".join([*base_words[2:], "typo", base_words[5]]),
        " ".join(base_words[9:]),
        "x",
    ]
    term_sets = [
        set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
        for text in texts
    ]
    doc_frequencies = Counter(term for terms in term_sets for term in terms)
    lexicon_terms = {
        term
        for term, n in doc_frequencies.items()
        if len(texts) ** 0.2 <= n <= len(texts) ** 0.8
    }

    docs_df = with_conflicting_columns(
        make_df(spark, enumerate(texts)), "term", "content", "key_0", "fingerprint"
    )
    lexicon = build_lexicon(docs_df)
    fingerprints_df = compute_fingerprints(docs_df, lexicon)
    actual = [fingerprint for _, fingerprint in sorted(collect_rows(fingerprints_df))]
    expected = [
        frozenset(terms & lexicon_terms) or text or ""
        for terms, text in zip(term_sets, texts)
    ]
    assert lexicon.n_rows == len(lexicon_terms)
    assert (
        len(set(actual))
        == len(set(expected))
        == len(set(zip(actual, expected, strict=True)))
    )
    assert actual[0] == actual[-4] == actual[-3] != actual[-2]
    assert not regex.search("Python|Pandas|Arrow", physical_plan(fingerprints_df))


def test_similarity_decreases_as_more_terms_differ(spark):
    lexicon = build_lexicon(make_df(spark, enumerate(generate_corpus())))
    shifted_docs = [
        (shift, " ".join(f"w{k + shift}" for k in range(100)))
        for shift in (0, 1, 15, 100)
    ]
    fingerprints_df = compute_fingerprints(make_df(spark, shifted_docs), lexicon)
    base_fingerprint = lit(fingerprints_df.where("doc_id = 0").first().fingerprint)
    similarities = dict(
        collect_rows(
            fingerprints_df.select(
                "doc_id", fingerprint_similarity(col("fingerprint"), base_fingerprint)
            )
        )
    )
    assert (
        1
        == similarities[0]
        > similarities[1]
        > similarities[15]
        > similarities[100]
        == 0
    )


def test_fingerprints_are_unchanged_when_lexicon_is_too_large_to_broadcast(
    spark, request
):
    docs_df = make_df(
        spark,
        [*enumerate(generate_corpus()), (None, "w1 w2"), (None, "w1 w2"), (0, "w3")],
    )
    lexicon = build_lexicon(docs_df)
    expected = collect_rows(compute_fingerprints(docs_df, lexicon))
    assert len(expected) == len(generate_corpus()) + 2
    request.getfixturevalue("as_if_large")
    assert_same_rows(compute_fingerprints(docs_df, lexicon), expected)


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        compute_fingerprints(
            make_df(spark, []), build_lexicon(make_df(spark, []))
        ).collect()
        == []
    )
