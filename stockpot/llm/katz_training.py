"""Train a Katz backoff model on every n-gram of a corpus, without count cutoffs.

Based on Katz, "Estimation of probabilities from sparse data" (1987). A model is a folder of Parquet tables:

- ``words``: the vocabulary.
- ``ngrams``: per ``shard``, a packed block of highest-order n-gram counts. Lower orders are derived by summing them.
- ``weights``: per ``shard``, the backoff weights of its contexts.
- ``split_bigrams``: per ``shard``, a block of counts for bigrams whose first word is split across shards.
- ``settings``: the number of shards, the Good-Turing discounts, and the split words' weights. Written last.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stockpot.llm.arrays import pack_columns, unpack
from stockpot.llm.binary_files import create_output_folder
from stockpot.llm.katz_model import KatzModel
from stockpot.llm.katz_shards import (
    RELIABLE_COUNT_THRESHOLD,
    Counts,
    Sharding,
    SmoothingParams,
    expand_ngram_orders,
    compute_shard_backoff_weights,
    compute_context_totals,
    good_turing_discounts,
    compute_log_weights,
)
from stockpot.llm.tasks import (
    WorkerCachedBroadcast,
    compute_num_groups,
    to_record_batch,
    eager_shuffle_cleanup,
    sanitize_text,
)
from stockpot.llm.texts import text_slices
from stockpot.llm.vocabulary import Vocabulary, WordCounts, WordIdEncoder
from stockpot.sources.scratch import store
from stockpot.sources.tables import create_local_table

TOKENS_PER_SHARD = 2**20

_BLOCKS_SCHEMA = "shard long, salt long, n_tokens long, block binary"
# Each row holds either a count of counts or a block of split-word bigrams, in the column that matches its role.
_SUMMARIES_SCHEMA = (
    "order long, previous long, count long, n long, seen long, lower double, "
    "shard long, origin long, part binary, whole binary, reply binary"
)
_SETTINGS_SCHEMA = {
    "n_shards": "bigint",
    "discounts": "array<array<double>>",
    "split_totals": "array<double>",
    "split_weights": "array<double>",
}
_MERGE_AT = 2**21
# Rows of sharded tables are megabytes each, so flush row groups every few rows to limit reader memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def train_katz(docs: DataFrame, folder: str, order: int = 3) -> KatzModel:
    """Count the n-grams of each full ``text`` and write the model to a new folder.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Null
    text is treated as empty, duplicate rows are counted each time, and other columns are ignored. A model
    trained on empty input contains only the unknown word, with probability 1.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    folder = create_output_folder(spark, folder)
    with eager_shuffle_cleanup(spark):
        vocabulary = Vocabulary.build(texts, f"{folder}/words")
        sharding = Sharding(
            vocabulary.counts,
            compute_num_groups(spark, vocabulary.counts.n_tokens, TOKENS_PER_SHARD),
        )
        ngrams = _write(
            _count_ngrams(texts, vocabulary, sharding, order), f"{folder}/ngrams"
        )
        unigram_smoothing = SmoothingParams(
            vocabulary.counts, [good_turing_discounts(vocabulary.counts.by_count())]
        )
        summaries = _summarize_ngrams(ngrams, sharding, unigram_smoothing)
        _write(
            summaries.selectExpr("shard", "whole AS block").dropna(),
            f"{folder}/split_bigrams",
        )
        settings = _compute_smoothing_params(
            summaries.filter("order IS NOT NULL"), vocabulary.counts, order
        )
        split_counts = summaries.select("shard", "reply").dropna()
        _write(
            _compute_backoff_weights(
                ngrams, split_counts, SmoothingParams(vocabulary.counts, *settings)
            ),
            f"{folder}/weights",
        )
    _write(
        create_local_table(spark, [(sharding.n_shards, *settings)], _SETTINGS_SCHEMA),
        f"{folder}/settings",
    )
    return KatzModel(spark, folder, vocabulary)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count_ngrams(
    texts: DataFrame, vocabulary: Vocabulary, sharding: Sharding, order: int
) -> DataFrame:
    # Sort so that a retried task produces identical blocks.
    sorted_texts = vocabulary.with_rare_words(texts).sortWithinPartitions("text")
    count_partition = partial(
        _count_batches, numbers=vocabulary.numbers, sharding=sharding, order=order
    )

    def merge(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_blocks(blocks, sharding)

    salted_counts = (
        sorted_texts.mapInArrow(count_partition, _BLOCKS_SCHEMA)
        .groupBy("shard", "salt")
        .applyInArrow(merge, _BLOCKS_SCHEMA)
    )
    return (
        salted_counts.groupBy("shard").applyInArrow(merge, _BLOCKS_SCHEMA).drop("salt")
    )


def _count_batches(
    batches: Iterator[pa.RecordBatch],
    numbers: WorkerCachedBroadcast[WordIdEncoder],
    sharding: Sharding,
    order: int,
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[text_slice]
        for batch in batches
        for text_slice in text_slices(batch["text"])
    ):
        ngram_counts, _ = Counts.of(numbers.get().ngrams(rows, order)[0])
        shards, sizes, blocks = zip(
            *sharding.blocks(ngram_counts.grams, ngram_counts.counts)
        )
        # Salt shards that are heavily skewed by a frequent context so they are partially aggregated first.
        salts = TaskContext.get().partitionId() % (
            1 + np.array(sizes) * sharding.n_shards // (4 * sum(sizes))
        )
        null_token_counts = pa.nulls(len(shards), pa.int64())
        yield pa.record_batch(
            {
                "shard": shards,
                "salt": salts,
                "n_tokens": null_token_counts,
                "block": blocks,
            }
        )


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], sharding: Sharding
) -> pa.RecordBatch:
    """Merge one shard's blocks incrementally, keeping memory use close to the size of its distinct n-grams."""

    def merge_counts(buffer: list[np.ndarray]) -> np.ndarray:
        columns = np.concatenate(buffer, axis=1)
        buffer.clear()
        ngram_counts, _ = Counts.of(columns[:-1], columns[-1])
        return np.vstack([ngram_counts.grams, ngram_counts.counts])

    buffer, n_pending = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        if n_pending > _MERGE_AT and n_pending > buffer[0].shape[1]:
            buffer, n_pending = [merge_counts(buffer)], 0
        buffer.append(unpack(row["block"]))
        n_pending += buffer[-1].shape[1]
    row["n_tokens"] = sum(int(matrix[-1].sum()) for matrix in buffer)
    if len(buffer) > 1:
        merged = merge_counts(buffer)
        [(_, _, row["block"])] = sharding.blocks(merged[:-1], merged[-1])
    return pa.RecordBatch.from_pylist([row])


def _summarize_ngrams(
    ngrams: DataFrame, sharding: Sharding, unigram_smoothing: SmoothingParams
) -> DataFrame:
    """Compute counts of counts for all n-grams. Split-word bigrams must first be aggregated across shards."""

    def merge_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                list(_merge_split_bigrams(partials, unigram_smoothing)),
                _SUMMARIES_SCHEMA,
            )
        )

    shard_summaries = store(
        ngrams.mapInArrow(
            partial(_summarize_shards, sharding=sharding), _SUMMARIES_SCHEMA
        ),
        "shard-summaries",
    )
    split_summaries = (
        shard_summaries.filter("part IS NOT NULL")
        .groupBy("shard")
        .applyInArrow(merge_partials, _SUMMARIES_SCHEMA)
    )
    return shard_summaries.filter("part IS NULL").union(
        store(split_summaries, "split-summaries")
    )


def _summarize_shards(
    batches: Iterator[pa.RecordBatch], sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    for source_shard, block in (
        pair
        for batch in batches
        for pair in zip(batch["shard"].to_pylist(), batch["block"])
    ):
        rows = []
        for level, _ in expand_ngram_orders(block.as_py()):
            counts, order = level.counts, len(level.grams)
            if order == 2:
                is_split = sharding.is_split(level.grams[0])
                split_blocks = sharding.blocks(
                    level.grams[:, is_split], counts[is_split]
                )
                rows += [
                    {"shard": shard, "origin": source_shard, "part": split_block}
                    for shard, _, split_block in split_blocks
                ]
                counts = counts[~is_split]
            n_with_count = np.bincount(counts[counts <= RELIABLE_COUNT_THRESHOLD])
            rows += [
                {"order": order, "count": count, "n": n}
                for count, n in enumerate(n_with_count)
            ]
        yield to_record_batch(rows, _SUMMARIES_SCHEMA)


def _merge_split_bigrams(
    partials: pa.Table, unigram_smoothing: SmoothingParams
) -> Iterator[dict]:
    """Yield the global counts (``whole``), each source shard's subset of them (``reply``), and stats per split word."""
    matrices = list(map(unpack, partials["part"].to_pylist()))
    combined = np.hstack(matrices)
    merged, inverse_indices = Counts.of(combined[:2], combined[2])
    yield {
        "shard": partials["shard"][0].as_py(),
        "whole": pack_columns(*merged.grams, merged.counts),
    }
    end_offsets = np.cumsum([matrix.shape[1] for matrix in matrices])
    for source_shard, matrix, indices in zip(
        partials["origin"].to_pylist(), matrices, np.split(inverse_indices, end_offsets)
    ):
        yield {
            "shard": source_shard,
            "reply": pack_columns(*matrix[:2], merged.counts[indices]),
        }

    histogram, bin_indices = Counts.of(
        np.stack(
            [merged.grams[0], np.minimum(merged.counts, RELIABLE_COUNT_THRESHOLD + 1)]
        )
    )
    sums = np.bincount(bin_indices, merged.counts).astype(np.int64), np.bincount(
        bin_indices, unigram_smoothing.unigram(merged.grams[1])
    )
    for context_word, count, n, raw_total, unigram_mass in zip(
        *histogram.grams, histogram.counts, *sums
    ):
        yield {
            "order": 2,
            "previous": context_word,
            "count": count,
            "n": n,
            "seen": raw_total,
            "lower": unigram_mass,
        }


def _compute_smoothing_params(
    count_stats: DataFrame, word_counts: WordCounts, order: int
) -> tuple[list, list[float], list[float]]:
    """Return the discounts for each order, and the context totals and backoff weights of the split words."""
    # Safe to collect: a few rows per order and per split word, with at most twice as many split words as shards.
    rows = (
        count_stats.groupBy("order", "previous", "count")
        .sum("n", "seen", "lower")
        .collect()
    )
    n_with_count = [
        Counter(word_counts.by_count()),
        *(Counter() for _ in range(order - 1)),
    ]
    for ngram_order, _, count, n, _, _ in rows:
        n_with_count[ngram_order - 1][count] += n
    discounts = list(map(good_turing_discounts, n_with_count))

    sums = np.zeros((1 + max((row.previous or 0 for row in rows), default=0), 3))
    for _, context_word, count, _, raw_total, unigram_mass in rows:
        if context_word is not None:
            sums[context_word] += (
                raw_total,
                raw_total * discounts[1][min(count, RELIABLE_COUNT_THRESHOLD)],
                unigram_mass,
            )
    raw_totals, discounted_totals, lower_order_mass = sums.T
    totals = compute_context_totals(raw_totals, discounted_totals)
    return (
        discounts,
        totals.tolist(),
        compute_log_weights(1 - discounted_totals / totals, lower_order_mass).tolist(),
    )


def _compute_backoff_weights(
    ngrams: DataFrame, split_counts: DataFrame, smoothing: SmoothingParams
) -> DataFrame:
    def compute_weights(
        shard_ngrams: pa.Table, shard_split_counts: pa.Table
    ) -> pa.Table:
        weights = compute_shard_backoff_weights(
            shard_ngrams["block"][0].as_py(),
            smoothing,
            shard_split_counts["reply"].to_pylist(),
        )
        return pa.table({"shard": shard_ngrams["shard"], "block": [weights]})

    return (
        ngrams.groupBy("shard")
        .cogroup(split_counts.groupBy("shard"))
        .applyInArrow(compute_weights, "shard long, block binary")
    )
