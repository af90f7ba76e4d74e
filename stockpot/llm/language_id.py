"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training takes one pass: each task counts n-grams per language and bucket, and Spark aggregates the
counts. The model is a matrix of log-probabilities whose size does not depend on the corpus. It is
broadcast, so texts are scored without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockpot.llm.tasks import (
    WorkerCachedBroadcast,
    map_texts,
    sanitize_text,
    with_struct_fields,
)
from stockpot.llm.texts import (
    TEXT_SEPARATOR,
    CharacterNormalizer,
    ngram_hashes,
    text_slices,
)

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**24

_BATCH_BYTES = 2**19
_MAX_GATHER_CELLS = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log-likelihoods per n-gram bucket (row) and language (column)."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column with the ``lang_pred`` and ``score`` of the ``text`` column."""
        scorer = WorkerCachedBroadcast(
            spark,
            _Scorer,
            self.languages,
            self.log_priors,
            self.log_likelihoods,
            self.longest_ngram,
        )
        schema = "lang_pred string, score double"
        return map_texts(
            lambda texts: scorer.get().predict(texts),
            sanitize_text(),
            schema,
            _BATCH_BYTES,
        )


def train_language_model(
    labelled_docs: DataFrame,
    longest_ngram: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a language classifier on each row's full ``text`` and ``lang`` label.

    Rows with a null label or no letters are skipped, and duplicate rows are counted each time.
    If no rows remain, the model has no languages. Raises ``ValueError`` before counting any n-grams
    if the model would exceed ``MAX_MODEL_CELLS`` cells.
    """
    examples = labelled_docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    n_examples = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(n_examples) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit the model; lower bucket_bits"
        )
    languages = list(n_examples)

    count_partition = partial(
        _count_ngrams, languages=languages, longest=longest_ngram, bits=bucket_bits
    )
    partial_counts = examples.mapInArrow(
        count_partition, "bucket long, language long, n long"
    )
    cells = (
        partial_counts.groupBy("bucket", "language")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((2**bucket_bits, len(languages)), float(smoothing))
    counts[cells["bucket"].to_numpy(), cells["language"].to_numpy()] += cells[
        "n"
    ].to_numpy()
    priors = np.array(list(n_examples.values()), float)
    likelihoods = counts / counts.sum(axis=0)
    return LanguageModel(
        languages,
        np.log(priors / priors.sum()),
        np.log(likelihoods, dtype="f4"),
        longest_ngram,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, and its probability as ``score``.

    Text that is null or has no letters gets ``und`` and a score of 0, as does all text if the model has no languages.
    Ties go to the language that sorts first. All rows are kept; existing columns with these names are replaced.
    """
    return with_struct_fields(docs, model.prediction(docs.sparkSession))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows whose ``score`` exceeds ``min_score``, unchanged. Undetermined (``und``) rows are dropped."""
    return docs.filter(model.prediction(docs.sparkSession)["score"] > min_score)


def _iter_ngram_buckets(
    code_points: np.ndarray, longest: int, bits: int
) -> Iterator[np.ndarray]:
    """For each n, yield the hash bucket of the n-gram at each position. Separators map to an extra sentinel bucket."""
    separator_indices = np.flatnonzero(code_points == TEXT_SEPARATOR)
    for hashes in ngram_hashes(code_points, longest):
        buckets = hashes >> np.uint32(32 - bits)
        buckets[separator_indices] = 2**bits
        yield buckets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], longest: int, bits: int
) -> Iterator[pa.RecordBatch]:
    normalizer = CharacterNormalizer()
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(2**bits + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in text_slices(texts, _BATCH_BYTES):
                code_points, _ = normalizer.fold(
                    texts[text_slice].to_pylist(), gap=longest
                )
                for buckets in _iter_ngram_buckets(code_points, longest, bits):
                    counts[language] += np.bincount(buckets, minlength=2**bits + 1)
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts[:-1])
        language_ids = np.full(len(nonzero_buckets), languages.index(language))
        yield pa.record_batch(
            {
                "bucket": nonzero_buckets,
                "language": language_ids,
                "n": bucket_counts[nonzero_buckets],
            }
        )


class _Scorer:
    def __init__(
        self,
        languages: list[str],
        log_priors: np.ndarray,
        log_likelihoods: np.ndarray,
        longest: int,
    ):
        self._labels = pa.array([*languages, UNDETERMINED])
        self._log_priors = log_priors
        self._weights = np.vstack(
            [log_likelihoods, np.zeros((1, len(languages)), np.float32)]
        )
        self._bits = len(log_likelihoods).bit_length() - 1
        self._longest = longest
        self._folder = CharacterNormalizer()

    def predict(self, texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(self._log_priors))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if len(self._log_priors) and has_letter.any():
            # Each character is counted once per n-gram length, so rescale to avoid overconfident scores.
            logits = (
                self._log_likelihoods(texts.filter(has_letter).to_pylist())
                / self._longest
                + self._log_priors
            )
            label_indices[has_letter] = logits.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [self._labels.take(label_indices), scores], ["lang_pred", "score"]
        )

    def _log_likelihoods(self, texts: list[str]) -> np.ndarray:
        """Multiply the sparse text-by-n-gram matrix, stored as row offsets and bucket indices, by the weights."""
        code_points, row_offsets = self._folder.fold(texts, gap=self._longest)
        buckets_by_order = list(
            _iter_ngram_buckets(code_points, self._longest, self._bits)
        )
        sums = np.zeros((len(texts), len(self._log_priors)))
        chunk_size = _MAX_GATHER_CELLS // len(self._log_priors)
        for start in range(0, len(code_points), chunk_size):
            chunk_weights = sum(
                self._weights.take(buckets[start : start + chunk_size], axis=0)
                for buckets in buckets_by_order
            )
            rows = slice(
                np.searchsorted(row_offsets, start, "right") - 1,
                np.searchsorted(row_offsets[:-1], start + chunk_size),
            )
            sums[rows] += np.add.reduceat(
                chunk_weights.astype(float), np.maximum(row_offsets[rows] - start, 0)
            )
        return sums
