import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockpot.llm import text_encoder, token_shards
from stockpot.llm.arrays import splitmix64_finalize
from stockpot.llm.inputs import vocabulary_path
from stockpot.llm.jobs import WORD_VOCABULARY, shard_token_ids
from stockpot.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from stockpot.llm.text_encoder import TextEncoder
from stockpot.llm.token_shards import TokenShards, write_token_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def encode_with_offsets(
    docs: list[tuple], vocabulary: str
) -> list[tuple[int, int, np.ndarray]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in sorted(docs)
    }
    return [
        (doc_id, offset, np.array(token_ids[doc_id], "<u4"))
        for doc_id, offset in zip(
            token_ids, accumulate(map(len, token_ids.values()), initial=0)
        )
    ]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 4, 9, 100, 40_000])
def test_hash_is_perfect_and_minimal(n_keys):
    hashes = splitmix64_finalize(np.arange(n_keys) * 1024 - 5)
    slots = compute_slots(
        hashes, find_pilots(hashes)[compute_buckets(hashes, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch):
    monkeypatch.setattr(text_encoder, "_MEMORY_BYTES", 100_000)
    rng = random.Random(1)
    fragments = [
        *"aAé İΣ'sS.,!?:-1 \n\xa0\x85\x1c\u0301味🍲\u0958",
        "<|endoftext|>",
        "'re",
    ]
    per_word_encoder, full_text_encoder = (
        TextEncoder(spark, vocabulary_path(WORD_VOCABULARY), 2, by_word)
        for by_word in (True, False)
    )
    for _ in range(20):
        texts = pa.array(
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)
        )
        assert per_word_encoder.encode(texts) == full_text_encoder.encode(texts)


@pytest.mark.parametrize(
    ("vocabulary", "by_word"), [(WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_looks_up_documents_by_id_in_raw_shards(
    spark, tmp_path, monkeypatch, vocabulary, by_word
):
    monkeypatch.setattr(token_shards, "KEYS_PER_PART", 2)
    docs = [
        *enumerate(EDGE_CASE_TEXTS, -4),
        *((n * 7919 % 101 + 2**40, generate_text(n, 30)) for n in range(40)),
        (2**63 - 1, "z"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*docs, docs[5], (-1, "y"), (None, "no id")]),
        "shard",
        "part",
        "offset",
    )
    encoder = TextEncoder(spark, vocabulary_path(vocabulary), end_id=2, by_word=by_word)
    write_token_shards(docs_df, str(tmp_path), encoder, shard_bytes=1000)

    shards = TokenShards.open(spark, str(tmp_path))
    expected = encode_with_offsets(docs, vocabulary)
    shard_files = sorted(tmp_path.glob("tokens-*.bin"))
    assert len(shard_files) > 5
    assert b"".join(file.read_bytes() for file in shard_files) == b"".join(
        token_ids.astype("<u2") for _, _, token_ids in expected
    )
    assert all(
        np.array_equal(shards.get(doc_id), token_ids)
        for doc_id, _, token_ids in expected
    )
    assert all(shards.get(missing_id) is None for missing_id in range(100, 300))

    requested_docs = [*expected[::3], expected[0]]
    fetched_df = shards.fetch(
        make_df(
            spark, [(77,), (None,), *((doc_id,) for doc_id, _, _ in requested_docs)]
        )
    )
    assert_same_rows(
        fetched_df,
        [
            (doc_id, offset, len(token_ids), token_ids.tobytes())
            for doc_id, offset, token_ids in requested_docs
        ],
    )


def test_job_matches_full_text_encoding(spark, small_tables):
    encoded_docs = encode_with_offsets(
        query_corpus(small_tables, "SELECT doc_id, text FROM documents"),
        WORD_VOCABULARY,
    )
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        for doc_id, offset, token_ids in encoded_docs
    ]
    assert_same_rows(shard_token_ids(spark, small_tables), expected)


def test_empty_corpus_writes_empty_shard_store(spark, tmp_path):
    assert (
        shard_token_ids(
            spark, write_corpus(tmp_path), str(tmp_path / "shards")
        ).collect()
        == []
    )
    assert TokenShards.open(spark, str(tmp_path / "shards")).get(0) is None
