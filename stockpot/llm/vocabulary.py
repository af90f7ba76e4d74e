"""Corpus vocabulary with word IDs assigned in descending order of frequency.

Small IDs for common words make n-grams compress well, and a word's count can be derived from its
ID with a small lookup table: a corpus of N tokens has fewer than sqrt(2N) distinct counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from stockpot.functions.expressions import collection_literal
from stockpot.llm.arrays import offsets, concat_ranges
from stockpot.llm.tasks import WorkerCachedBroadcast
from stockpot.llm.texts import hash_words, text_slices
from stockpot.operators.joins import BROADCAST_BYTES, lookup_join, salted_join
from stockpot.sources.scratch import store, store_with_stats

START, UNKNOWN, FIRST_WORD = 0, 1, 2
BROADCAST_WORDS = BROADCAST_BYTES // 16

_END_HASH = 0
_WORDS_PER_FLUSH = 2**21


@dataclass(frozen=True)
class WordCounts:
    """Word frequency histogram: the distinct ``counts`` in descending order and the number of words with each."""

    counts: np.ndarray
    n_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the corpus."""
        return int(self.counts @ self.n_words)

    def by_count(self) -> dict[int, int]:
        """Return a mapping from each count to the number of words with that count."""
        return dict(zip(self.counts.tolist(), self.n_words.tolist()))

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """Return the count for each word ID. ``START`` and ``UNKNOWN`` have a count of 0."""
        return np.append(0, self.counts)[
            np.searchsorted(FIRST_WORD + offsets(self.n_words), numbers, "right")
        ]


class WordIdEncoder:
    """Encodes texts as word IDs in a task, using the broadcast common words and the rare words joined to each row."""

    def __init__(self, hashes: np.ndarray, numbers: np.ndarray):
        self._hashes, self._numbers = hashes, numbers

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the word ID for each hash, or ``UNKNOWN`` if not found."""
        word_ids = np.full(len(hashes), UNKNOWN)
        if len(self._hashes):
            sort_order = np.argsort(hashes)
            indices = np.minimum(
                np.searchsorted(self._hashes, hashes[sort_order]), len(self._hashes) - 1
            )
            word_ids[sort_order] = np.where(
                self._hashes[indices] == hashes[sort_order],
                self._numbers[indices],
                UNKNOWN,
            )
        return word_ids

    def ngrams(
        self, batch: pa.RecordBatch, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix with one column of ``order`` word IDs per token (in text order), and token counts per row."""
        hashes, codes, lengths = _tokens(batch["text"])
        word_ids = self.find(hashes)
        if "rare_words" in batch.column_names:
            rare_hashes, rare_ids = (
                batch[name].flatten().to_numpy()
                for name in ("rare_words", "rare_numbers")
            )
            sort_order = np.argsort(rare_hashes)
            word_ids = np.maximum(
                word_ids,
                WordIdEncoder(rare_hashes[sort_order], rare_ids[sort_order]).find(
                    hashes
                ),
            )
        row_offsets = offsets(lengths + order - 1)
        padded_ids = np.full(row_offsets[-1], START)
        positions = concat_ranges(row_offsets[:-1] + order - 1, lengths)
        padded_ids[positions] = word_ids[codes]
        return (
            np.stack([padded_ids[positions - lag] for lag in reversed(range(order))]),
            lengths,
        )


class Vocabulary:
    """A Parquet table of ``word`` (64-bit hash), ``number`` (word ID) and ``count``. End-of-text counts as a word."""

    def __init__(self, spark: SparkSession, path: str):
        self._words = spark.read.schema("word long, number long, count long").parquet(
            path
        )
        histogram = (
            self._words.groupBy("count")
            .agg(count("*").alias("n"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        self.counts = WordCounts(
            histogram["count"].to_numpy(), histogram["n"].to_numpy()
        )
        self._is_common = col("number") < FIRST_WORD + BROADCAST_WORDS
        common_words = (
            self._words.where(self._is_common)
            .select("word", col("number").cast("int"))
            .toArrow()
        )
        common_words = common_words.sort_by("word")
        self._has_rare_words = len(common_words) < self.counts.n_words.sum()
        self.numbers = WorkerCachedBroadcast(
            spark,
            WordIdEncoder,
            common_words["word"].to_numpy(),
            common_words["number"].to_numpy(),
        )

    @classmethod
    def build(cls, texts_df: DataFrame, path: str) -> "Vocabulary":
        """Build and write a vocabulary from the ``text`` column, lowercasing A-Z and splitting on ASCII whitespace."""
        counts_df = texts_df.select("text").mapInArrow(
            _count_words, "word long, count long"
        )
        counts_df = (
            counts_df.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .orderBy(desc("count"), "word")
        )
        row_in_partition = monotonically_increasing_id() % 2**33
        ranked_df = store(
            counts_df.withColumns(
                {"part": spark_partition_id(), "row": row_in_partition}
            ),
            "ranked-words",
        )
        partition_sizes = dict(ranked_df.groupBy("part").count().collect())
        start_ids = FIRST_WORD + offsets(
            [
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0))
            ]
        )
        word_id = get(
            collection_literal(start_ids.tolist(), "array<long>"), "part"
        ) + col("row")
        ranked_df.select("word", word_id.alias("number"), "count").write.parquet(path)
        return cls(texts_df.sparkSession, path)

    def with_rare_words(self, texts_df: DataFrame) -> DataFrame:
        """Join each ``text`` with the IDs of its words that did not fit in the broadcast. No-op if all words fit."""
        if not self._has_rare_words:
            return texts_df
        keyed_df = texts_df.withColumn("row", xxhash64(*texts_df.columns))
        lookup_keys_df = store(
            keyed_df.mapInArrow(
                partial(_find_uncommon_words, self.numbers), "row long, word long"
            ),
            "uncommon-words",
        )
        matched_df = salted_join(
            lookup_keys_df, self._words.where(~self._is_common), "word", spread_by="row"
        )
        rare_words_df = matched_df.groupBy("row").agg(
            collect_set(struct("word", "number")).alias("rare")
        )
        rare_words_df = rare_words_df.selectExpr(
            "row", "rare.word AS rare_words", "rare.number AS rare_numbers"
        )
        keyed_df = keyed_df.withColumn("task", spark_partition_id())
        return lookup_join(
            keyed_df,
            store_with_stats(rare_words_df, "rare-words"),
            "row",
            spread_by="task",
            how="left",
        )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each token's index into them, and the token count per text."""
    hashes, lengths = hash_words(texts)
    codes, distinct_hashes = pd.factorize(
        np.insert(hashes.view(np.int64), np.cumsum(lengths), _END_HASH), size_hint=2**17
    )
    return distinct_hashes, codes, lengths + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        hashes, counts = map(np.concatenate, zip(*partial_counts))
        codes, distinct_hashes = pd.factorize(hashes)
        return pa.record_batch(
            {
                "word": distinct_hashes,
                "count": np.bincount(codes, counts).astype(np.int64),
            }
        )

    buffer = []
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        hashes, codes, _ = _tokens(texts)
        buffer.append((hashes, np.bincount(codes)))
        if sum(len(hashes) for hashes, _ in buffer) >= _WORDS_PER_FLUSH:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _find_uncommon_words(
    numbers: WorkerCachedBroadcast[WordIdEncoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        hashes, codes, lengths = _tokens(rows["text"])
        is_uncommon = (numbers.get().find(hashes) == UNKNOWN)[codes]
        row_word_pairs = (
            np.repeat(np.arange(len(rows)), lengths)[is_uncommon] * len(hashes)
            + codes[is_uncommon]
        )
        row_indices, word_indices = np.divmod(np.unique(row_word_pairs), len(hashes))
        yield pa.record_batch(
            {"row": rows["row"].take(row_indices), "word": hashes[word_indices]}
        )
