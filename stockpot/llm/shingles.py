"""Word shingle sets and their pairwise intersection sizes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from stockpot.llm.arrays import (
    splitmix64_finalize,
    offsets,
    concat_ranges,
    slice_by_size,
)
from stockpot.llm.texts import hash_words

_CELLS_AT_ONCE = 2**21
# Approximate cost of enumerating one pair of sets that share a shingle, measured in matrix product cells.
_CELLS_PER_PAIR = 300


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. ``values`` concatenates the sorted sets and ``sizes`` holds each set's size."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build the set of ``width``-word shingles for each text, lowercasing ASCII letters.

        A text with fewer than ``width`` words yields one shingle, or an empty set if it has no words.
        """
        word_hashes, word_counts = hash_words(texts)
        boundaries = offsets(word_counts + width - 1)
        padded = np.zeros(boundaries[-1] + width, np.uint64)
        padded[concat_ranges(boundaries[:-1], word_counts)] = word_hashes
        hashes = sum(
            padded[i : i + boundaries[-1]] * (factor | 1)
            for i, factor in enumerate(splitmix64_finalize(np.arange(width)))
        )

        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        values, boundaries = hashes[
            concat_ranges(boundaries[:-1], shingle_counts)
        ], offsets(shingle_counts)
        for start, end in pairwise(boundaries.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values), bool)
        is_first_occurrence[1:] = values[1:] != values[:-1]
        is_first_occurrence[boundaries[:-1][shingle_counts > 0]] = True
        return cls(
            values[is_first_occurrence],
            np.diff(offsets(is_first_occurrence)[boundaries]),
        )

    def holders(self) -> np.ndarray:
        """Return the index of the set that each value belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def digests(self) -> np.ndarray:
        """Return a 128-bit hash of each set as two 64-bit integers."""
        digests = (
            xxhash.xxh3_128_digest(self.values[start:end])
            for start, end in pairwise(offsets(self.sizes))
        )
        return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    Frequent shingles are counted by matrix multiplication, and rare ones by enumerating pairs.
    """
    shingles, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_codes = codes[: len(left.values)]
    right_codes = codes[len(left.values) :]
    left_set_ids = left.holders()
    right_set_ids = right.holders()
    n_left, n_right = (
        np.bincount(side_codes, minlength=len(shingles))
        for side_codes in (left_codes, right_codes)
    )
    overlap_counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    is_frequent = n_left * n_right * _CELLS_PER_PAIR >= overlap_counts.size

    columns = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    n_columns = is_frequent.sum()
    batch_size = max(_CELLS_AT_ONCE // max(overlap_counts.shape), 1)
    for start in range(0, n_columns, batch_size):
        width = min(batch_size, n_columns - start)
        left_matrix = _build_incidence_matrix(
            left_set_ids, columns[left_codes] - start, len(left.sizes), width
        )
        right_matrix = _build_incidence_matrix(
            right_set_ids, columns[right_codes] - start, len(right.sizes), width
        )
        overlap_counts += (left_matrix @ right_matrix.T).astype(np.int64)

    n_matches = np.where(is_frequent, 0, n_right)[left_codes]
    if n_matches.any():
        postings = right_set_ids[np.argsort(right_codes)]
        posting_starts = offsets(n_right)[left_codes]
        for batch_slice in slice_by_size(n_matches, _CELLS_AT_ONCE):
            rows = np.repeat(left_set_ids[batch_slice], n_matches[batch_slice])
            flat_indices = (
                rows * len(right.sizes)
                + postings[
                    concat_ranges(posting_starts[batch_slice], n_matches[batch_slice])
                ]
            )
            overlap_counts += np.bincount(
                flat_indices, minlength=overlap_counts.size
            ).reshape(overlap_counts.shape)
    return overlap_counts


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    matrix = np.zeros((height, width), np.float32)
    in_bounds = (columns >= 0) & (columns < width)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
