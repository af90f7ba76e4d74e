import pytest

from stockpot.llm.jobs import strip_boilerplate
from stockpot.llm.line_dedup import (
    drop_boilerplate,
    remove_boilerplate,
    find_boilerplate_lines,
)
from stockpot.sql import build_job_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

# (doc_id, text, site, expected cleaned text, expected number of lines removed)
CASES = [
    (1, "Menu\nours\n\nMenu", "a", "ours\n", 2),
    (2, " Menu\r\n\ntwo sites", "b", "\ntwo sites", 1),
    (2, "menu\ntwo sites\n", "a", "menu\ntwo sites\n", 0),
    (3, "Menu\n", "c", "", 1),
    (None, "two sites\nMenu", None, "two sites", 1),
    (4, None, "d", None, 0),
    (5, "", "e", "", 0),
    *[(6, "ours\nMenu", "a", "ours", 1)] * 20,
    (7, "long\nMenu\n" * 20_000, "a", "long\n" * 20_000, 20_000),
]


@pytest.mark.parametrize("large", [False, True])
def test_removes_lines_by_distinct_site_count_not_occurrence_count(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    docs_df = make_df(
        spark, [(doc_id, text, None, site) for doc_id, text, site, _, _ in CASES]
    )
    docs_df = with_conflicting_columns(
        docs_df, "row", "line", "site", "doc", "unwanted", "n_lines_removed"
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3).select(
        "doc_id", "text", "n_lines_removed", "doc"
    )
    assert_same_rows(
        cleaned_df,
        [
            (doc_id, cleaned_text, n_removed, "mine")
            for doc_id, _, _, cleaned_text, n_removed in CASES
        ],
    )
    filtered_df = drop_boilerplate(docs_df, min_sites=3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [
            (doc_id, cleaned_text)
            for doc_id, _, _, cleaned_text, _ in CASES
            if doc_id != 3
        ],
    )


@pytest.mark.parametrize("large", [False, True])
def test_preserves_first_copy_of_article_duplicated_across_sites(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    article = f"{generate_text(1, 60)}\n\n{generate_text(2, 60)}"
    other_article = generate_text(3, 100)
    docs = [
        (doc_id, article, None, f"site-{doc_id}")
        for doc_id in (None, *range(20, 8, -1), 9)
    ]
    docs += [
        (doc_id, text, None, f"site-{site}")
        for site in range(12)
        for doc_id, text in [(None, other_article), (30 + site, "Menu")]
    ]
    docs_df = with_conflicting_columns(make_df(spark, docs), "doc", "n_lines_removed")
    filtered_df = drop_boilerplate(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [(9, article), (None, other_article)]
    )


def test_job_removes_license_lines_and_keeps_lines_shared_by_two_or_three_sources(
    spark, medium_tables
):
    license_lines = {
        "All rights reserved.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under the Apache License, Version 2.0.",
        "Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 3.",
    }
    lines_sql = "SELECT source, trim(unnest(string_split(text, chr(10)))) AS line FROM documents"
    source_counts = dict(
        query_corpus(
            medium_tables,
            f"SELECT line, count(DISTINCT source) FROM ({lines_sql}) GROUP BY line",
        )
    )
    shared_lines = {
        line for line, n_sources in source_counts.items() if n_sources in (2, 3)
    }
    assert license_lines <= source_counts.keys() and len(shared_lines) > 500
    cleaned_rows = strip_boilerplate(spark, medium_tables).collect()
    remaining_lines = {
        line.strip(" ") for row in cleaned_rows for line in row.text.split("\n")
    }
    assert not license_lines & remaining_lines
    assert shared_lines <= remaining_lines


def test_site_threshold_is_exact_with_low_precision_sketches(spark):
    lines_df = spark.range(1, 700).selectExpr(
        "id AS line", "explode(sequence(1, id)) AS row"
    )
    occurrences_df = lines_df.selectExpr("line", "row", "xxhash64(line, row) AS site")
    assert_same_rows(
        find_boilerplate_lines(occurrences_df, min_sites=300, sketch_bits=7),
        [(n,) for n in range(300, 700)],
    )


@pytest.mark.parametrize("n_sites", [0, 10, None], ids=["empty", "odd", "given"])
def test_job_matches_reference_sql(spark, tmp_path, medium_tables, n_sites):
    docs = [
        (100 * site + i, text, None, str(site))
        for site in range(n_sites or 0)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = (
        medium_tables if n_sites is None else write_corpus(tmp_path, documents=docs)
    )
    assert_same_rows(
        strip_boilerplate(spark, data_dir),
        query_corpus(data_dir, build_job_sql(strip_boilerplate)),
    )
