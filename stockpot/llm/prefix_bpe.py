"""Byte-level BPE using dynamic programming over prefixes.

Based on van Antwerpen and Neubeck, "So many tokens, so little time" (2024). A token sequence is the
BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes. So of
all the tokens a prefix ends with, exactly one is compatible with the last token of the preceding bytes.
A table of these last tokens stores the encoding of every prefix: text can be appended without
recomputation, and an edit only re-encodes the surrounding pieces.
"""

import math
import re
from collections.abc import Callable, Hashable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stockpot.llm.arrays import offsets

# Pre-tokenization pattern for GPT-2-style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_CACHE_SIZE = 2**20

# Code points that became letters or digits after Unicode 16. Rank-file encoders treat them as neither.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_PIECE_START = -1
_LOOKAHEAD_PIECES = 2
_MAX_CACHED_PIECE_LENGTH = 32


class PrefixBpe:
    """Encodes each match of ``pattern`` independently, merging the lowest-rank pair first (leftmost on ties).

    Token IDs are packed as little-endian unsigned 32-bit integers. A *prefix table* has one signed integer
    per byte of text: the last token of the prefix ending there, bitwise complemented at the end of a piece.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        remembered: int = DEFAULT_CACHE_SIZE,
    ):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._token_array = pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1)), pa.binary()
        )
        self._packed_ids = {rank: rank.to_bytes(4, "little") for rank in self._tokens}
        self._pattern_for = _make_pattern_selector(pattern)
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._longest_token = max(map(len, ranks))
        self._merges = _BoundedCache(self._replay_merges, remembered)
        self._fits = _BoundedCache(self._check_neighbours, remembered)
        self._pieces = _BoundedCache(
            self._encode_piece,
            remembered,
            lambda piece: len(piece) <= _MAX_CACHED_PIECE_LENGTH,
        )

    def encode(self, text: str) -> bytes:
        """Encode text as packed token IDs."""
        return b"".join(
            map(
                self._pieces.__getitem__,
                self._pattern_for(text).findall(text, concurrent=False),
            )
        )

    def decode(self, packed_ids: list[bytes]) -> pa.Array:
        """Decode each sequence of packed token IDs to bytes. Raise IndexError for an out-of-vocabulary ID."""
        tokens = self._token_array.take(np.frombuffer(b"".join(packed_ids), "<u4"))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        token_offsets = offsets([len(ids) // 4 for ids in packed_ids])
        return pc.binary_join(pa.ListArray.from_arrays(token_offsets, tokens), b"")

    def table(self, text: str) -> np.ndarray:
        """Build the prefix table for a text."""
        return self.edit("", np.empty(0, "<i4"), 0, 0, text)[1]

    def ids(self, table: np.ndarray) -> bytes:
        """Extract the packed token IDs from a prefix table."""
        return self._trace_back(np.maximum(table, ~table).tolist())

    def edit(
        self, text: str, table: np.ndarray, start: int, end: int, replacement: str
    ) -> tuple[str, np.ndarray]:
        """Replace ``text[start:end]`` and return the new text and prefix table, re-encoding only around the edit.

        The pattern must match every character, use no lookbehind, and look at most two characters past a match.
        """
        edited_text = text[:start] + replacement + text[end:]
        prefix = text[:start].encode()
        suffix_start = len(prefix) + len(replacement.encode())
        byte_delta = len(replacement.encode()) - len(text[start:end].encode())
        piece_ends = np.flatnonzero(table[: len(prefix)] < 0)[:-_LOOKAHEAD_PIECES] + 1
        position = int(piece_ends[-1]) if len(piece_ends) else 0

        parts = [table[:position]]
        for match in self._pattern_for(edited_text).finditer(
            edited_text, start - len(prefix[position:].decode())
        ):
            if position >= suffix_start and _is_piece_start(
                table, position - byte_delta
            ):
                parts.append(table[position - byte_delta :])
                break
            piece, last_tokens = match[0].encode(), []
            if position < len(prefix) and _is_piece_start(table, position):
                old_entries = table[position : min(position + len(piece), len(prefix))]
                last_tokens = old_entries[
                    np.minimum.accumulate(old_entries) >= 0
                ].tolist()
            last_tokens = self._complete(piece, last_tokens)
            last_tokens[-1] = ~last_tokens[-1]
            parts.append(np.array(last_tokens, "<i4"))
            position += len(piece)
        return edited_text, np.concatenate(parts)

    def _encode_piece(self, piece: str) -> bytes:
        return self._trace_back(self._complete(piece.encode(), []))

    def _complete(self, piece: bytes, known_tokens: list[int]) -> list[int]:
        """Return the last token of each prefix of a piece, reusing ``known_tokens`` for the shortest prefixes."""
        last_tokens = [_PIECE_START, *known_tokens]
        is_compatible = self._fits
        n_encoded = len(known_tokens)
        for end, (token, length) in self._endings.iter(
            piece.decode("latin-1"), max(n_encoded - self._longest_token, 0)
        ):
            if end == n_encoded and is_compatible[last_tokens[-length], token]:
                last_tokens.append(token)
                n_encoded += 1
        # A piece that is itself in the vocabulary encodes as one token, even if no merge sequence produces it.
        last_tokens[-1] = self._ranks.get(piece, last_tokens[-1])
        return last_tokens[1:]

    def _trace_back(self, last_tokens: list[int]) -> bytes:
        ids, end = [], len(last_tokens)
        while end:
            token = last_tokens[end - 1]
            ids.append(self._packed_ids[token])
            end -= len(self._tokens[token])
        return b"".join(reversed(ids))

    def _check_neighbours(self, pair: tuple[int, int]) -> bool:
        """Return whether two adjacent tokens are compatible: BPE builds both without merging across their boundary."""
        left, right = pair
        right_steps = self._merges[right]
        if right_steps[-1][1] != self._tokens[right]:
            return False
        if left == _PIECE_START:
            return True
        left_steps, i, j = self._merges[left], 0, 0
        while True:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_rank = self._ranks.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _replay_merges(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Run BPE on a token's bytes and return (next merge rank, first part, last part) for each step."""
        parts = [bytes([byte]) for byte in self._tokens[token]]
        steps = []
        while True:
            merges = (
                (self._ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            rank, i = min(merges, default=(math.inf, 0))
            steps.append((rank, parts[0], parts[-1]))
            if rank == math.inf:
                return steps
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


def _make_pattern_selector(pattern: str) -> "Callable[[str], regex.Pattern]":
    """Return a selector that uses a slower pattern, limited to Unicode 16 letters and digits, only when needed."""
    newer_ranges = re.sub(
        r"\w+", lambda match: chr(int(match[0], 16)), _POST_UNICODE_16_RANGES
    ).split()
    newer_char_prefilter = re.compile(
        f"[{''.join(span for span in newer_ranges if ord(span[0]) < 2**16)}\U00010000-\U0010ffff]"
    )
    default_pattern = regex.compile(pattern)
    unicode16_pattern = regex.compile(
        re.sub(
            r"\\p\{[LN]\}",
            lambda match: f"[{match[0]}--[{''.join(newer_ranges)}]]",
            pattern,
        ),
        regex.V1,
    )
    return lambda text: (
        unicode16_pattern if newer_char_prefilter.search(text) else default_pattern
    )


def _is_piece_start(table: np.ndarray, position: int) -> bool:
    return position == 0 or table[position - 1] < 0


class _BoundedCache(dict):
    """Memoizes a function, evicting the newest half of the entries when the cache is full.

    Frequent keys tend to be inserted early, so the oldest half still serves most lookups.
    """

    def __init__(
        self,
        func: Callable,
        max_size: int,
        should_cache: Callable[[Hashable], bool] = lambda key: True,
    ):
        super().__init__()
        self._function, self._limit = func, max_size
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable) -> object:
        value = self._function(key)
        if len(self) >= self._limit:
            for _ in range(self._limit // 2):
                self.popitem()
        if self._worth_keeping(key):
            self[key] = value
        return value
