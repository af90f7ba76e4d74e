"""Approximate search for passages of indexed items in a batch of texts, using q-gram filtering and local alignment.

Based on Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a
given length" (2006). An edit changes at most q of a passage's q-grams. So if a passage of m characters
occurs with k edits, at least m - q + 1 - kq of its q-grams match exactly, on k + 1 adjacent diagonals.
Only diagonal bands with that many hits are aligned, and the filter has no false negatives.

A match of twice the minimum length has a half that also matches, so the filter only needs to find shorter
matches. It counts hits in item windows that overlap by that length, so each such match lies within a window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stockpot.llm.arrays import (
    offsets,
    concat_ranges,
    run_slices,
    find_runs,
    slice_by_size,
)
from stockpot.llm.texts import CharacterNormalizer, ngram_hashes

_MAX_Q = 12
_RECOUNT_Q = 5
_MIN_HITS = 12
_HITS_AT_ONCE = 2**20
_BANDS_PER_BATCH = 2**11
_CELLS_AT_ONCE = 2**15
_BIN_BITS = 32
_EDIT_COST = 100
_LENGTH_BONUS = 30


class _Bands(NamedTuple):
    """Alignment bands, each pairing an item segment with a text over ``width`` diagonals starting at ``diagonal``.

    A diagonal is a character offset in the concatenated texts minus an offset in the concatenated items.
    """

    text: np.ndarray
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    diagonal: np.ndarray
    width: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Bands":
        return _Bands(*(column[indexer] for column in self))


class PassageIndex:
    """A q-gram index of items. A passage is any substring of at least ``passage_chars``, or an entire shorter item."""

    def __init__(
        self, items: list[str], edit_percent: int, passage_chars: int, min_chars: int
    ):
        self._folder = CharacterNormalizer()
        self._edit_percent = edit_percent
        self._points, item_offsets = self._folder.fold(items, gap=1)
        # Normalization adds a space before each item, and a space and a gap after it.
        item_starts = item_offsets[:-1] + 1
        self._item_length = np.diff(item_offsets) - 3
        self._shortest = np.minimum(self._item_length, passage_chars)

        stride = 2 * passage_chars
        n_windows = np.maximum((self._item_length - 1) // stride, 1) * (
            self._item_length >= max(min_chars, 1)
        )
        self._item = np.repeat(np.arange(len(items)), n_windows)
        window_offsets = concat_ranges(np.zeros_like(n_windows), n_windows) * stride
        self._start = item_starts[self._item] + window_offsets
        self._length = np.minimum(
            self._item_length[self._item] - window_offsets, 2 * stride
        )

        max_lengths = np.minimum(self._length, stride - 1)
        window_q = np.empty_like(max_lengths)
        self._needed_hits = np.empty_like(max_lengths)
        for length in np.unique(max_lengths):
            lengths = np.arange(min(length, passage_chars), length + 1)
            max_edits = self._budget(lengths)
            # Use the largest q for each window that still requires enough hits to make false positives rare.
            q = np.clip(((lengths + 1 - _MIN_HITS) // (max_edits + 1)).min(), 1, _MAX_Q)
            window_q[max_lengths == length] = q
            self._needed_hits[max_lengths == length] = (
                lengths + 1 - (max_edits + 1) * q
            ).min()
        self._bin_width = int(self._budget(max_lengths).max(initial=0)) + 1
        self._postings = {
            q: _Postings(
                hashes, np.flatnonzero(window_q == q), self._start, self._length - q + 1
            )
            for q, hashes in enumerate(ngram_hashes(self._points, _MAX_Q), 1)
            if (window_q == q).any()
        }

    def search(self, texts: list[str]) -> dict[tuple[int, int], tuple[int, int]]:
        """Return the length and edit count of the best passage for each matching (text index, item index) pair.

        The best passage has the most unused edit budget, with ties broken in favor of the longest.
        """
        code_points, text_offsets = self._folder.fold(texts, gap=1)
        bands = self._recount(
            code_points, self._promising_bands(code_points, text_offsets)
        )
        # With a per-character bonus, a true match scores at least the minimum length's bonus. Spurious hits do not.
        scores, _ = self._align(
            code_points, text_offsets, bands, self._edit_percent + _LENGTH_BONUS
        )
        bands = self._merge(
            bands.take(scores >= _LENGTH_BONUS * self._shortest[bands.item])
        )

        scores, lengths = self._align(
            code_points, text_offsets, bands, self._edit_percent
        )
        # Enforcing the minimum length multiplies the cost by that length, so only redo alignments that are too short.
        too_short = lengths < self._shortest[bands.item]
        scores[too_short], lengths[too_short] = self._align(
            code_points,
            text_offsets,
            bands.take(too_short),
            self._edit_percent,
            passages=True,
        )

        matches = np.flatnonzero(scores >= 0)
        sorted_matches = matches[np.lexsort((lengths[matches], scores[matches]))]
        edit_counts = (lengths * self._edit_percent - scores) // _EDIT_COST
        rows = np.column_stack([bands.text, bands.item, lengths, edit_counts])[
            sorted_matches
        ].tolist()
        return {(text, item): (length, n_edits) for text, item, length, n_edits in rows}

    def _budget(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self._edit_percent // 100

    def _promising_bands(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> _Bands:
        """Return a candidate band for each window with enough hits in two adjacent bins, once per text it overlaps."""
        margin = int(self._length.max(initial=0))
        candidate_bins = [np.empty(0, np.int64)]
        for q, hashes in enumerate(
            ngram_hashes(code_points, max(self._postings, default=0)), 1
        ):
            if q in self._postings:
                bins, n_hits = _count_values(
                    (windows << _BIN_BITS) + (diagonals + margin) // self._bin_width
                    for windows, diagonals in self._postings[q].hits(hashes)
                )
                n_hits[:-1] += np.where(np.diff(bins) == 1, n_hits[1:], 0)
                candidate_bins.append(
                    bins[n_hits >= self._needed_hits[bins >> _BIN_BITS]]
                )
        windows, first_bins = np.divmod(np.concatenate(candidate_bins), 2**_BIN_BITS)
        # An alignment can extend up to one bin width to either side of its hits.
        position = (first_bins - 1) * self._bin_width - margin
        width = np.full_like(windows, 4 * self._bin_width)
        start = self._start[windows]
        length = self._length[windows]
        first_text, last_text = (
            np.searchsorted(text_offsets[1:-1], bound, "right")
            for bound in (position, position + width + length)
        )
        columns = self._item[windows], start, length, position - start, width
        return _Bands(
            concat_ranges(first_text, last_text - first_text + 1),
            *(np.repeat(column, last_text - first_text + 1) for column in columns)
        )

    def _recount(self, code_points: np.ndarray, bands: _Bands) -> _Bands:
        """Keep bands that also have enough shorter q-gram hits. One coincidentally shared phrase adds few of those."""
        n_hits = np.zeros_like(bands.length)
        for batch_start in range(0, len(n_hits), _BANDS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _BANDS_PER_BATCH)
            batch = bands.take(batch_slice)
            n_rows = batch.length.max()
            n_diagonals = batch.width.max()
            text_chars = code_points.take(
                batch.start + batch.diagonal + np.arange(n_rows + n_diagonals)[:, None],
                mode="clip",
            )
            # Each diagonal has a bitmask over the most recent rows, with a bit set for each mismatch.
            mismatch_bits = np.full((n_diagonals, len(batch.start)), 255, np.uint8)
            for row in range(n_rows):
                mismatch_bits += mismatch_bits
                mismatch_bits |= text_chars[
                    row : row + n_diagonals
                ] != self._points.take(batch.start + row, mode="clip")
                n_hits[batch_slice] += (
                    (mismatch_bits & 2**_RECOUNT_Q - 1).min(axis=0) == 0
                ) & (row < batch.length)
        required_hits = (
            self._shortest[bands.item] * (100 - _RECOUNT_Q * self._edit_percent) // 100
            - _RECOUNT_Q
            + 1
        )
        return bands.take(n_hits >= required_hits)

    def _merge(self, bands: _Bands) -> _Bands:
        """Merge bands that a single passage could span. Both ends of a long best passage match, so both have bands."""
        bands = bands.take(np.lexsort((bands.diagonal, bands.item, bands.text)))
        max_distance = bands.width + self._budget(self._item_length[bands.item])
        is_group_start = np.ones(len(max_distance), bool)
        is_group_start[1:] = (
            (np.diff(bands.text) != 0)
            | (np.diff(bands.item) != 0)
            | (np.diff(bands.diagonal) > max_distance[1:])
        )
        group_starts = np.flatnonzero(is_group_start)
        start = np.minimum.reduceat(bands.start, group_starts)
        length = np.maximum.reduceat(bands.start + bands.length, group_starts) - start
        # Pad by half the edit budget: leaving the diagonals between the ends costs as many edits as returning.
        padding = self._budget(length) // 2
        diagonal = bands.diagonal[group_starts] - padding
        width = (
            np.maximum.reduceat(bands.diagonal + bands.width, group_starts)
            + padding
            - diagonal
        )
        return _Bands(
            bands.text[group_starts],
            bands.item[group_starts],
            start,
            length,
            diagonal,
            width,
        )

    def _align(
        self,
        code_points: np.ndarray,
        text_offsets: np.ndarray,
        bands: _Bands,
        char_score: int,
        passages: bool = False,
    ) -> np.ndarray:
        """Return the score and length of each band's best local alignment. ``passages`` enforces the minimum length.

        An alignment scores ``char_score`` per item character, minus ``_EDIT_COST`` per edit.
        """
        min_lengths = self._shortest[bands.item] * passages
        results = np.empty((2, len(min_lengths)), np.int64)
        # Bands in a batch are padded to the same size, so group bands of similar size together.
        size_buckets = np.frexp(bands.width)[1] * 64 + np.frexp(bands.length)[1]
        order = np.lexsort((bands.length, size_buckets))
        for _, run in run_slices(size_buckets[order]):
            group_indices = order[run]
            for batch_slice in slice_by_size(
                bands.width[group_indices] * (min_lengths[group_indices] + 1),
                _CELLS_AT_ONCE,
            ):
                indices = group_indices[batch_slice]
                results[:, indices] = self._align_in_step(
                    code_points,
                    text_offsets,
                    bands.take(indices),
                    char_score,
                    min_lengths[indices],
                )
        return results

    def _align_in_step(
        self,
        code_points: np.ndarray,
        text_offsets: np.ndarray,
        bands: _Bands,
        char_score: int,
        min_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        n_rows = int(bands.length.max())
        n_diagonals = int(bands.width.max())
        positions = (bands.start + bands.diagonal)[:, None] + np.arange(
            n_rows + n_diagonals
        )
        # Positions outside a band's own text are clipped to the surrounding gaps, which never match.
        text_chars = code_points[
            np.clip(
                positions,
                text_offsets[bands.text, None] - 1,
                text_offsets[bands.text + 1, None] - 1,
            )
        ]

        # Each DP cell packs score * scale + length. Layer n holds the best alignments of at least n characters.
        scale = n_rows + 1
        gain = char_score * scale + 1
        cost = _EDIT_COST * scale
        dtype = np.int32 if (n_rows + n_diagonals) * (gain + cost) < 2**31 else np.int64
        gap_costs = np.arange(n_diagonals, dtype=dtype) * cost
        cells = np.zeros((len(min_lengths), min_lengths.max() + 1, n_diagonals), dtype)
        band_indices = np.arange(len(min_lengths))
        best = np.full(len(min_lengths), -scale, dtype)
        for row in range(n_rows):
            item_chars = self._points.take(bands.start + row, mode="clip")[
                :, None, None
            ]
            next_cells = cells - (
                text_chars[:, None, row : row + n_diagonals] != item_chars
            ) * dtype(cost)
            np.maximum(
                next_cells[..., :-1], cells[..., 1:] - cost, out=next_cells[..., :-1]
            )
            next_cells = np.maximum.accumulate(next_cells + gap_costs, axis=2) + (
                gain - gap_costs
            )
            cells[:, 0], cells[:, 1:] = (
                np.maximum(next_cells[:, 0], 0),
                next_cells[:, :-1],
            )
            can_end = (min_lengths <= row + 1) & (row < bands.length)
            np.maximum(
                best,
                cells[band_indices, min_lengths].max(axis=1),
                out=best,
                where=can_end,
            )
        return np.divmod(best, scale)


class _Postings:
    """Inverted index from q-gram hash to window positions. Collisions only add hits, so no match is lost."""

    def __init__(
        self,
        hashes: np.ndarray,
        windows: np.ndarray,
        starts: np.ndarray,
        qgram_counts: np.ndarray,
    ):
        positions = concat_ranges(starts[windows], qgram_counts[windows])
        bits = min(len(positions).bit_length() + 5, 23)
        self._shift = np.uint32(32 - bits)
        slots = hashes[positions] >> self._shift
        order = np.argsort(slots)
        self._window = np.repeat(windows, qgram_counts[windows])[order]
        self._offset = positions[order] - starts[self._window]
        self._edges = offsets(np.bincount(slots, minlength=2**bits)).astype(np.int32)
        self._is_used = np.diff(self._edges) > 0

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the window and diagonal of every q-gram hit, in batches of bounded size."""
        slots = hashes >> self._shift
        positions = np.flatnonzero(self._is_used.take(slots))
        slots = slots[positions]
        posting_starts = self._edges.take(slots)
        counts = self._edges.take(slots + 1) - posting_starts
        for batch_slice in slice_by_size(counts, _HITS_AT_ONCE):
            postings = concat_ranges(posting_starts[batch_slice], counts[batch_slice])
            yield self._window[postings], np.repeat(
                positions[batch_slice], counts[batch_slice]
            ) - self._offset[postings]


def _count_values(batches: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values across all batches, and their counts."""
    empty = np.empty(0, np.int64)
    partial_counts = [np.unique(batch, return_counts=True) for batch in batches] or [
        (empty, empty)
    ]
    if len(partial_counts) == 1:
        return partial_counts[0]
    values, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(values)
    starts, _ = find_runs(values[order])
    return values[order[starts]], np.add.reduceat(counts[order], starts)
