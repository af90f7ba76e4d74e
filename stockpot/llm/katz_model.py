"""Score texts with a stored Katz backoff model that is too large for a single machine.

Each token's n-gram is shuffled, in packed blocks, to the shard that can evaluate it. N-grams that back
off to the bigram of a split word are forwarded to a split-bigram shard, and scores are summed per document.
Hot shards are replicated across several tasks to mitigate skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, octet_length

from stockpot.llm.arrays import (
    splitmix64_finalize,
    offsets,
    pack_columns,
    run_slices,
    unpack,
)
from stockpot.llm.katz_shards import (
    Sharding,
    ShardModel,
    SmoothingParams,
    SplitShardModel,
)
from stockpot.llm.tasks import WorkerCachedBroadcast, to_record_batch, sanitize_text
from stockpot.llm.texts import text_slices
from stockpot.llm.vocabulary import Vocabulary, WordIdEncoder
from stockpot.sources.tables import create_local_table

TEXT_BYTES_PER_TASK = 32 * 2**20

_BLOCKS_SCHEMA = "shard long, copy long, kind long, block binary"
_SUM_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")
# Fixed-point unit for partial scores. Integers pack well, and their sum does not depend on the order of addition.
_SCORE_UNIT = -(2.0**-34)
_EVAL_BATCH_SIZE = 2**16
_SHARDING_BATCH_SIZE = 2**19


class _BlockKind(IntEnum):
    """Block payload types, in the order a task must process them."""

    COUNTS = 0
    WEIGHTS = 1
    QUESTIONS = 2  # Queries: n-grams to score, each with its document ID.
    SUMS = 3


_Matrices = Iterator[tuple[_BlockKind, np.ndarray]]


class KatzModel:
    """A Katz backoff model loaded from a folder written by ``train_katz``."""

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: Vocabulary | None = None
    ):
        self._spark, self._folder = spark, folder
        settings = spark.read.parquet(f"{folder}/settings").first()
        self._vocabulary = vocabulary or Vocabulary(spark, f"{folder}/words")
        word_counts = self._vocabulary.counts
        self._smoothing = SmoothingParams(
            word_counts,
            settings.discounts,
            settings.split_totals,
            settings.split_weights,
        )
        self._sharding = Sharding(word_counts, settings.n_shards)

    @property
    def n_training_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return self._vocabulary.counts.n_tokens

    def score(self, docs: DataFrame, base_smoothing: float = 0.1) -> DataFrame:
        """Return the log10 probability of each full ``text``, including its end-of-text token, as ``score``.

        Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the unigram
        log10 probability with additive smoothing of ``base_smoothing``. Null text is treated as empty. Rows with a
        null ID are dropped, and rows that share an ID are summed as one document. Other input columns are ignored.
        """
        replica_counts = self._copies(
            docs.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        )
        scorer = _Scorer(
            self._vocabulary.numbers,
            self._smoothing,
            self._sharding,
            replica_counts,
            base_smoothing,
        )
        texts = docs.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        ).where("doc_id IS NOT NULL")
        query_blocks = self._vocabulary.with_rare_words(texts).mapInArrow(
            scorer.ask, _BLOCKS_SCHEMA
        )
        sharded_blocks = self._behind(
            query_blocks,
            replica_counts,
            ngrams=_BlockKind.COUNTS,
            weights=_BlockKind.WEIGHTS,
        )
        scored_blocks = sharded_blocks.mapInArrow(scorer.answer, _BLOCKS_SCHEMA)
        schema = ", ".join(f"{name} long" for name in _SUM_COLUMNS)
        partial_sums = self._behind(
            scored_blocks, replica_counts, split_bigrams=_BlockKind.COUNTS
        ).mapInArrow(scorer.finish, schema)
        count_aggs = (F.sum(name).alias(name) for name in ("n_tokens", "n_known"))
        score_aggs = (
            (F.sum(name) * _SCORE_UNIT).alias(name) for name in ("base_score", "score")
        )
        return partial_sums.groupBy("doc_id").agg(*count_aggs, *score_aggs)

    def _table(self, name: str, schema: str = "shard long, block binary") -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")

    def _copies(self, n_text_bytes: int) -> dict[int, int]:
        """Return the replica count of each shard that needs multiple tasks. There are fewer such shards than tasks."""
        n_replicas = ceil(
            col("n_tokens")
            / max(self.n_training_tokens, 1)
            * (n_text_bytes / TEXT_BYTES_PER_TASK)
        )
        shards = self._table("ngrams", "shard long, n_tokens long")
        return dict(shards.where(n_replicas > 1).select("shard", n_replicas).collect())

    def _behind(
        self, blocks: DataFrame, replica_counts: dict[int, int], **tables: _BlockKind
    ) -> DataFrame:
        """Co-partition ``blocks`` with the stored tables by shard and replica, sorting the model's blocks first."""
        model_tables = (
            self._table(name).withColumn("kind", lit(kind.value))
            for name, kind in tables.items()
        )
        replica_lookup = broadcast(
            create_local_table(
                self._spark,
                list(replica_counts.items()),
                {"shard": "bigint", "n_copies": "bigint"},
            )
        )
        replica_id = expr("explode(sequence(0L, coalesce(n_copies, 1) - 1)) AS copy")
        model_blocks = (
            reduce(DataFrame.union, model_tables)
            .join(replica_lookup, "shard", "left")
            .select("shard", replica_id, "kind", "block")
        )
        return (
            model_blocks.union(blocks)
            .repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", "kind")
        )


@dataclass(frozen=True)
class _Scorer:
    """The three executor-side scoring stages: build queries, score n-grams and resolve split-word bigrams."""

    numbers: WorkerCachedBroadcast[WordIdEncoder]
    smoothing: SmoothingParams
    sharding: Sharding
    copies: dict[int, int]
    base_smoothing: float

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return self._dealt(self._read_texts(batches))

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return self._dealt(
            _evaluate_shards(
                batches, partial(ShardModel, self.smoothing, self.sharding)
            )
        )

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sums in _coalesce_matrices(
            _evaluate_shards(batches, partial(SplitShardModel, self.smoothing)),
            _SHARDING_BATCH_SIZE,
        ):
            yield pa.record_batch(
                dict(zip(_SUM_COLUMNS, _sum_by_document(sums), strict=True))
            )

    def _read_texts(self, batches: Iterator[pa.RecordBatch]) -> _Matrices:
        word_counts = self.smoothing.words
        base_total = word_counts.n_tokens + self.base_smoothing * (
            word_counts.n_words.sum() + 1
        )
        for rows in (
            batch[text_slice]
            for batch in batches
            for text_slice in text_slices(batch["text"])
        ):
            ngrams, lengths = self.numbers.get().ngrams(rows, self.smoothing.order)
            doc_ids = rows["doc_id"].to_numpy()
            starts = offsets(lengths)[:-1]
            counts = word_counts.of(ngrams[-1])
            base_scores = np.add.reduceat(
                np.log10((counts + self.base_smoothing) / base_total), starts
            )
            n_known = np.add.reduceat(np.minimum(counts, 1), starts)
            yield _BlockKind.SUMS, np.stack(
                [
                    doc_ids,
                    lengths,
                    n_known,
                    _to_fixed_point(base_scores),
                    np.zeros_like(doc_ids),
                ]
            )
            yield _BlockKind.QUESTIONS, np.vstack([ngrams, np.repeat(doc_ids, lengths)])

    def _dealt(self, matrices: _Matrices) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for kind, matrix in _coalesce_matrices(matrices, _SHARDING_BATCH_SIZE):
            if kind == _BlockKind.QUESTIONS:
                blocks = (
                    (shard, block)
                    for shard, _, block in self.sharding.blocks(matrix[:-1], matrix[-1])
                )
            else:
                blocks = self._by_document(_sum_by_document(matrix))
            rows = [
                (shard, partition_id % self.copies.get(shard, 1), kind, block)
                for shard, block in blocks
            ]
            yield to_record_batch(rows, _BLOCKS_SCHEMA)

    def _by_document(self, sums: np.ndarray) -> Iterator[tuple[int, bytes]]:
        shards = splitmix64_finalize(sums[0]) % np.uint64(self.sharding.n_shards)
        sort_indices = np.argsort(shards, kind="stable")
        for shard, run in run_slices(shards[sort_indices]):
            yield shard, pack_columns(*sums.take(sort_indices[run], axis=1))


def _evaluate_shards(
    batches: Iterator[pa.RecordBatch], load_model: Callable
) -> _Matrices:
    """Load each shard from its stored blocks and score its queries. Partial sums pass through unchanged."""
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for _, shard_rows in groupby(rows, key=lambda row: (row["shard"], row["copy"])):
        model_blocks = []
        for kind, kind_rows in groupby(shard_rows, key=lambda row: row["kind"]):
            if kind == _BlockKind.QUESTIONS:
                yield from _score_queries(load_model(*model_blocks), kind_rows)
            elif kind == _BlockKind.SUMS:
                yield from (
                    (_BlockKind.SUMS, unpack(row["block"])) for row in kind_rows
                )
            else:
                model_blocks += [row["block"] for row in kind_rows]


def _score_queries(
    model: ShardModel | SplitShardModel, rows: Iterator[dict]
) -> _Matrices:
    """Yield per-document scores, plus follow-up queries for bigrams that another shard must resolve."""
    for _, queries in _coalesce_matrices(
        ((_BlockKind.QUESTIONS, unpack(row["block"])) for row in rows), _EVAL_BATCH_SIZE
    ):
        scores, is_unresolved = model.log_probabilities(queries[:-1])
        doc_indices, doc_ids = pd.factorize(queries[-1])
        sums = np.zeros((len(_SUM_COLUMNS), len(doc_ids)), np.int64)
        sums[0], sums[-1] = doc_ids, _to_fixed_point(np.bincount(doc_indices, scores))
        yield _BlockKind.SUMS, sums
        if is_unresolved.any():
            yield _BlockKind.QUESTIONS, queries[-3:, is_unresolved]


def _coalesce_matrices(matrices: _Matrices, min_columns: int) -> _Matrices:
    """Concatenate small matrices of the same kind to amortize per-call overhead."""
    buffers, sizes = {}, dict.fromkeys(_BlockKind, 0)
    for kind, matrix in matrices:
        buffers.setdefault(kind, []).append(matrix)
        sizes[kind] += matrix.shape[1]
        if sizes[kind] >= min_columns:
            sizes[kind] = 0
            yield kind, np.hstack(buffers.pop(kind))
    for kind, remaining in buffers.items():
        yield kind, np.hstack(remaining)


def _sum_by_document(partial_sums: np.ndarray) -> np.ndarray:
    doc_indices, doc_ids = pd.factorize(partial_sums[0])
    totals = np.zeros((len(partial_sums), len(doc_ids)), np.int64)
    totals[0] = doc_ids
    for total, values in zip(totals[1:], partial_sums[1:]):
        np.add.at(total, doc_indices, values)
    return totals


def _to_fixed_point(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores / _SCORE_UNIT).astype(np.int64)
