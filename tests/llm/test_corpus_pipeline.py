import pytest

import corpus_pipeline
from stockpot.llm.byte_tokens import read_ranks
from stockpot.llm.inputs import read_corpus_table, vocabulary_path
from stockpot.llm.jobs import BYTE_VOCABULARY
from stockpot.llm.prefix_bpe import PrefixBpe
from stockpot.sources.scratch import store
from tests.llm.support import (
    TABLE_SCHEMAS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def usual_batches_afterwards(spark):
    yield
    spark.conf.unset(corpus_pipeline.BATCH_SETTING)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(10)} | {
        10: generate_text(10, 30_000),
        None: generate_text(11, 50),
    }
    benchmark_text = generate_text(50, 30)
    rejected_texts = {20: None, 21: "", 22: "12 34", 30: "Accept cookies"}
    rejected_texts |= {
        40: f"{clean_texts[1]} more",
        41: clean_texts[2],
        50: f"so {benchmark_text}",
    }
    docs = [
        (doc_id, f"Accept cookies\n{text}", "xx", f"site-{doc_id}", 15 + len(text))
        for doc_id, text in clean_texts.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*docs, docs[3], *rejected_texts.items()],
        benchmark=[(1, benchmark_text)],
    )

    docs_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"),
        "score",
        "row",
        "doc",
        "digest",
        "item_id",
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = [*clean_texts, 3, *rejected_texts]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[20, 21, 22], [30], [3, 40, 41], [50], []], strict=True
    ):
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, data_dir), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert_same_rows(
            docs_df.select("doc_id"), [(doc_id,) for doc_id in remaining_ids]
        )

    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == str(4 * 2**20)
    encode = PrefixBpe(read_ranks(vocabulary_path(BYTE_VOCABULARY))).encode
    expected = [(text, len(text), encode(text)) for text in clean_texts.values()]
    assert_same_rows(docs_df.select("text", "n_chars", "token_ids"), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.columns == [*TABLE_SCHEMAS["documents"], "token_ids", "n_tokens"]
    assert result_df.collect() == []
