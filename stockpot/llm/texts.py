"""Vectorized helpers for converting text batches to word and character arrays."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from stockpot.llm.arrays import splitmix64_finalize, offsets, slice_by_size

BATCH_BYTES = 4 * 2**20
TEXT_SEPARATOR = 0

_SPACE = ord(" ")
_LONG_WORD_THRESHOLD = 64
_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SEPARATOR_SENTINEL = (
    "\ud800"  # A lone surrogate, which cannot occur in valid UTF-8 text.
)


def text_slices(
    texts: pa.Array, max_bytes: int = BATCH_BYTES, most_texts: int = 4096
) -> Iterator[slice]:
    """Yield slices bounded by byte size and row count to keep per-word and per-character arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_size(np.maximum(sizes, -(-max_bytes // most_texts)), max_bytes)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` indexes into ``distinct``, and ``lengths`` is the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        split = pc.ascii_split_whitespace(texts)
        parts = split.flatten()
        is_word = pc.binary_length(parts).to_numpy() > 0
        encoded = pc.dictionary_encode(parts.filter(is_word))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.diff(offsets(is_word)[split.offsets.to_numpy()]),
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and the word count per text, after lowercasing A-Z and splitting on ASCII whitespace."""
    text_bytes = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    joined = b" ".join([b"", *text_bytes, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == _SPACE) | (data - np.uint8(9) <= 4)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash all words in vectorized passes of eight bytes each. The few very long words are hashed individually.
    uint64_view = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))
    hashes = splitmix64_finalize(
        splitmix64_finalize(lengths)
        ^ uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    )
    pending_indices = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_THRESHOLD, 8):
        chunks = uint64_view[starts[pending_indices] + byte_offset] & _BYTE_MASKS.take(
            lengths[pending_indices] - byte_offset, mode="clip"
        )
        hashes[pending_indices] = splitmix64_finalize(hashes[pending_indices] ^ chunks)
        pending_indices = pending_indices[lengths[pending_indices] > byte_offset + 8]
    for i, start, length in zip(
        pending_indices, starts[pending_indices], lengths[pending_indices]
    ):
        hashes[i] = xxhash.xxh3_64_intdigest(joined[start : start + length])
    return hashes, np.diff(
        np.searchsorted(starts, offsets([len(text) + 1 for text in text_bytes]))
    )


class CharacterNormalizer:
    """Normalizes texts to lowercase letters, marks and digits, collapsing each run of other characters to one space."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._folded = np.full(len(code_points), _SPACE, np.uint32)
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
            self._folded[match.start() : match.end()] = code_points[
                match.start() : match.end()
            ]
        for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
            self._folded[ord(upper_char)] = ord(upper_char.lower()[0])
        self._folded[ord(_SEPARATOR_SENTINEL)] = TEXT_SEPARATOR

    def fold(self, texts: list[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized code points and text offsets. Each text is space-padded and followed by ``gap`` zeros."""
        joined = "".join(f" {text} {_SEPARATOR_SENTINEL * gap}" for text in texts)
        code_points = self._folded.take(
            np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        )
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[:1] = True
        code_points = code_points[keep_mask]
        return code_points, np.append(
            0, np.flatnonzero(code_points == TEXT_SEPARATOR)[gap - 1 :: gap] + 1
        )


def ngram_hashes(code_points: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``longest``, yield the hash of the n-gram at each position. The high bits are the best mixed.

    The same array is updated in place, so consume each result before advancing the iterator.
    """
    hashes = np.ones(len(code_points), np.uint32)
    for n in range(longest):
        hashes[: max(len(code_points) - n, 0)] ^= code_points[n:]
        hashes *= np.uint32(0x9E3779B1)
        yield hashes
