"""Per-shard probability estimation and lookup for a Katz backoff model.

N-grams are stored as matrices of word IDs, one column per n-gram, earliest word first. The shard key is
the second-to-last word, which backoff never drops, so an n-gram is co-located with its
context and with the lower-order n-grams it backs off to. A word that is too frequent for one shard is *split*
across several, salted by the preceding word. Only its bigrams then span shards. They are aggregated in a
second table, where the word is salted by the following word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard

from stockpot.llm.arrays import (
    splitmix64_finalize,
    offsets,
    pack_columns,
    run_slices,
    unpack,
)
from stockpot.llm.vocabulary import FIRST_WORD, WordCounts

RELIABLE_COUNT_THRESHOLD = 6


def good_turing_discounts(n_with_count: dict[int, int]) -> list[float]:
    """Return the Katz discount factor for each count from 0 to ``RELIABLE_COUNT_THRESHOLD``.

    Counts at or above the threshold are not discounted. If the counts of counts are too irregular to yield
    factors between 0 and 1, the threshold is lowered. If no threshold works, as in a tiny corpus, an absolute
    discount of 0.5 is applied to each count below ``RELIABLE_COUNT_THRESHOLD``.
    """
    n = [n_with_count.get(count, 0) for count in range(RELIABLE_COUNT_THRESHOLD + 1)]
    for threshold in range(RELIABLE_COUNT_THRESHOLD, 2, -1):
        if all(n[1:threshold]) and threshold * n[threshold] < n[1]:
            correction = threshold * n[threshold] / n[1]
            factors = [
                ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
                for r in range(1, threshold)
            ]
            if all(0 < factor <= 1 for factor in factors):
                return [1.0, *factors] + [1.0] * (
                    RELIABLE_COUNT_THRESHOLD + 1 - threshold
                )
    return [
        1.0,
        *(1 - 0.5 / count for count in range(1, RELIABLE_COUNT_THRESHOLD)),
        1.0,
    ]


def compute_context_totals(
    raw_totals: np.ndarray, discounted_totals: np.ndarray
) -> np.ndarray:
    """Return each context's denominator, adding a pseudocount for unseen words if discounting frees no mass."""
    return raw_totals + (discounted_totals == raw_totals)


def compute_log_weights(
    leftover_mass: np.ndarray, lower_order_mass: np.ndarray
) -> np.ndarray:
    """Return the log10 backoff weights that distribute exactly each context's leftover mass over its unseen words."""
    return np.log10(leftover_mass / (1 - lower_order_mass))


class Sharding:
    """Balances shards by assigning words round-robin by descending frequency, in splits of at most half a shard."""

    def __init__(self, word_counts: WordCounts, n_shards: int):
        self.n_shards = n_shards
        n_splits = -(
            -word_counts.counts // (word_counts.n_tokens // (2 * n_shards) + 1)
        )
        self._pieces = np.concatenate(
            [
                [1] * FIRST_WORD,
                np.repeat(n_splits[n_splits > 1], word_counts.n_words[n_splits > 1]),
                [1],
            ]
        )
        self._extra_pieces_before = offsets(self._pieces - 1)

    def is_split(self, word_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose continuation n-grams span multiple shards."""
        return self._pieces.take(word_ids, mode="clip") > 1

    def blocks(
        self, ngrams: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[int, int, bytes]]:
        """Partition n-grams and their values by shard, yielding (shard, number of n-grams, packed block) tuples."""
        context_words = ngrams[-2]
        salt_words = ngrams[-3 if len(ngrams) > 2 else -1]
        salts = salt_words % self._pieces.take(context_words, mode="clip")
        split_offsets = context_words + self._extra_pieces_before.take(
            context_words, mode="clip"
        )
        local_indices, shards = np.divmod(split_offsets + salts, self.n_shards)
        # Sort once on bit-packed keys. Ordering within a shard only helps compression, so it can be approximate.
        row_bits = len(values).bit_length()
        word_bits = (63 - row_bits - self.n_shards.bit_length()) // 2
        context_keys = np.minimum(
            local_indices, 2**word_bits - 1
        ) << word_bits | np.minimum(salt_words, 2**word_bits - 1)
        sorted_keys = np.sort(
            (shards << 2 * word_bits | context_keys) << row_bits
            | np.arange(len(values))
        )
        sort_indices = sorted_keys & (2**row_bits - 1)
        columns = [column.take(sort_indices) for column in (*ngrams, values)]
        for shard, run in run_slices(sorted_keys >> (2 * word_bits + row_bits)):
            yield shard, int(run.stop - run.start), pack_columns(
                *(column[run] for column in columns)
            )


class SmoothingParams:
    """Model parameters shared by all tasks.

    Holds the word counts, the discounts for each order starting at 1, and the context totals and
    log10 backoff weights of split words, indexed by word ID.
    """

    def __init__(
        self,
        word_counts: WordCounts,
        discounts: Sequence[Sequence[float]],
        split_totals: Sequence[float] = (),
        split_weights: Sequence[float] = (),
    ):
        self.words = word_counts
        self.order = len(discounts)
        self.split_totals = np.array(split_totals)
        self.split_weights = np.array(split_weights)
        self._discounts = np.array(discounts)
        discounted_total = (
            self.discounted(word_counts.counts, order=1) @ word_counts.n_words
        )
        self._total = compute_context_totals(word_counts.n_tokens, discounted_total)
        self._unknown = 1 - discounted_total / self._total

    def discounted(self, counts: np.ndarray, order: int) -> np.ndarray:
        """Return the discounted counts for n-grams of the given order."""
        return counts * self._discounts[order - 1].take(counts, mode="clip")

    def unigram(self, word_ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities. All mass freed by discounting is assigned to the unknown word."""
        counts = self.words.of(word_ids)
        return np.where(
            counts > 0, self.discounted(counts, order=1) / self._total, self._unknown
        )

    def split_bigram(self, context_words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the conditional probabilities of split-word bigrams, given their counts across all shards."""
        return self.discounted(counts, order=2) / self.split_totals[context_words]


@dataclass(frozen=True)
class Counts:
    """Distinct n-grams of one order with their counts."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray | None = None
    ) -> tuple["Counts", np.ndarray]:
        """Aggregate counts by n-gram. Also return the index of each input n-gram in the result."""
        inverse_indices, keys = pd.factorize(_compute_ngram_keys(ngrams))
        unique_indices = np.empty(len(keys), np.int64)
        unique_indices[inverse_indices] = np.arange(len(inverse_indices))
        return (
            cls(
                ngrams.take(unique_indices, axis=1),
                np.bincount(inverse_indices, counts).astype(np.int64),
            ),
            inverse_indices,
        )

    def estimate(self, smoothing: SmoothingParams) -> "Estimates":
        """Estimate conditional probabilities by dividing discounted counts by their context totals."""
        context_indices, context_keys = pd.factorize(
            _compute_ngram_keys(self.grams[:-1])
        )
        discounted_counts = smoothing.discounted(self.counts, len(self.grams))
        discounted_totals = np.bincount(context_indices, discounted_counts)
        totals = compute_context_totals(
            np.bincount(context_indices, self.counts), discounted_totals
        )
        return Estimates(
            discounted_counts / totals[context_indices],
            context_indices,
            context_keys,
            1 - discounted_totals / totals,
        )


@dataclass(frozen=True)
class Estimates:
    """Each n-gram's probability and context index, and each context's key and leftover probability mass."""

    probabilities: np.ndarray
    contexts: np.ndarray
    context_keys: np.ndarray
    left_over: np.ndarray


def expand_ngram_orders(block: bytes) -> list[tuple[Counts, np.ndarray | None]]:
    """Return a shard's counts from bigrams up. Higher orders include each n-gram's suffix index in the order below."""
    columns = unpack(block)
    level = Counts(columns[:-1], columns[-1])
    levels = []
    while len(level.grams) > 2:
        lower_level, suffix_indices = Counts.of(level.grams[1:], level.counts)
        levels.append((level, suffix_indices))
        level = lower_level
    return [(level, None), *reversed(levels)]


def compute_shard_backoff_weights(
    block: bytes, smoothing: SmoothingParams, split_blocks: list[bytes]
) -> bytes:
    """Return the compressed log10 backoff weights of a shard's contexts, shortest contexts first.

    ``split_blocks`` holds the global counts of this shard's split-word bigrams.
    """
    split_bigrams = np.hstack([np.empty((3, 0), np.int64), *map(unpack, split_blocks)])
    global_lookup = _LookupTable(
        _compute_ngram_keys(split_bigrams[:2]),
        smoothing.split_bigram(split_bigrams[0], split_bigrams[2]),
    )
    weights, probs = [], None
    for level, suffix_indices in expand_ngram_orders(block):
        lower_order_probs = (
            smoothing.unigram(level.grams[-1])
            if suffix_indices is None
            else probs[suffix_indices]
        )
        estimates = level.estimate(smoothing)
        weights.append(
            compute_log_weights(
                estimates.left_over, np.bincount(estimates.contexts, lower_order_probs)
            )
        )
        probs = estimates.probabilities
        if suffix_indices is None:
            global_probs, is_split = global_lookup.find(
                _compute_ngram_keys(level.grams)
            )
            probs[is_split] = global_probs[is_split]
    return zstandard.compress(np.concatenate(weights, dtype="<f8").tobytes(), level=1)


class SplitShardModel:
    """Probability lookup for one shard of split-word bigrams. The shard is empty if no block is given."""

    def __init__(self, smoothing: SmoothingParams, block: bytes | None = None):
        self._smoothing = smoothing
        split_bigrams = unpack(block) if block else np.empty((3, 0), np.int64)
        self._probabilities = _LookupTable(
            _compute_ngram_keys(split_bigrams[:2]),
            np.log10(smoothing.split_bigram(split_bigrams[0], split_bigrams[2])),
        )

    def log_probabilities(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return log10 probabilities for the bigrams ``ShardModel`` left unresolved, and an all-false unresolved mask."""
        log_probs, is_seen = self._probabilities.find(_compute_ngram_keys(ngrams))
        context_words, next_words = ngrams[:, ~is_seen]
        log_probs[~is_seen] = self._smoothing.split_weights[context_words] + np.log10(
            self._smoothing.unigram(next_words)
        )
        return log_probs, np.zeros_like(is_seen)


class ShardModel:
    """Probability lookup for one shard of a model. The shard is empty if no block is given."""

    def __init__(
        self,
        smoothing: SmoothingParams,
        sharding: Sharding,
        block: bytes | None = None,
        weights: bytes = b"",
    ):
        self._smoothing = smoothing
        self._sharding = sharding
        self._probabilities: dict[int, _LookupTable] = {}
        self._weights: dict[int, _LookupTable] = {}
        if not block:
            return
        remaining_weights = np.frombuffer(zstandard.decompress(weights), "<f8")
        for level, _ in expand_ngram_orders(block):
            estimates = level.estimate(smoothing)
            level_weights, remaining_weights = np.split(
                remaining_weights, [len(estimates.context_keys)]
            )
            self._probabilities[len(level.grams)] = _LookupTable(
                _compute_ngram_keys(level.grams), np.log10(estimates.probabilities)
            )
            self._weights[len(level.grams)] = _LookupTable(
                estimates.context_keys, level_weights
            )

    def log_probabilities(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log10 probability of each n-gram's last word given its context, and a mask of *unresolved* n-grams.

        An unresolved n-gram has backed off to a split-word bigram, whose log10 probability must still be added.
        """
        order = len(ngrams)
        all_false = np.zeros(ngrams.shape[1], bool)
        if order == 1:
            return np.log10(self._smoothing.unigram(ngrams[0])), all_false
        is_unresolved = self._sharding.is_split(ngrams[0]) if order == 2 else all_false
        log_probs, is_seen = self._probabilities.get(order, _EMPTY_TABLE).find(
            _compute_ngram_keys(ngrams)
        )
        log_probs[is_unresolved] = 0
        backoff_indices = np.flatnonzero(~is_seen & ~is_unresolved)
        unseen_ngrams = ngrams.take(backoff_indices, axis=1)
        weights, _ = self._weights.get(order, _EMPTY_TABLE).find(
            _compute_ngram_keys(unseen_ngrams[:-1])
        )
        lower_order_log_probs, is_unresolved[backoff_indices] = self.log_probabilities(
            unseen_ngrams[1:]
        )
        log_probs[backoff_indices] = weights + lower_order_log_probs
        return log_probs, is_unresolved


class _LookupTable:
    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._index = pd.Index(keys)
        self._values = np.append(values, 0.0)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's value (0 if missing) and a mask of the keys that were found."""
        indices = self._index.get_indexer(keys)
        return self._values[indices], indices >= 0


_EMPTY_TABLE = _LookupTable(np.empty(0, np.int64), np.empty(0))


def _compute_ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    keys = ngrams[0]
    for word_ids in ngrams[1:]:
        keys = splitmix64_finalize(keys).view(np.int64) + word_ids
    return keys
