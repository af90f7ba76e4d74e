"""Batch text tokenization in Spark tasks using the ``tokenizers`` library."""

import os
import struct
from collections.abc import Callable, Iterator
from pathlib import Path
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stockpot.llm.arrays import to_binary_array, offsets
from stockpot.llm.tasks import WorkerCachedBroadcast
from stockpot.llm.texts import Words

_MEMORY_BYTES = 2**28
_ENTRY_BYTES = 150
_ENCODE_BATCH_SIZE = 256
_TRAILING_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Encodes texts without special tokens, padding or truncation, and appends ``end_id`` to each text.

    ``by_word`` caches the encoding of each distinct word per worker, which is many times faster. It produces the same
    token IDs only if the tokenizer drops whitespace and splits both on whitespace and between letters and punctuation.
    Token IDs are stored as uint16 if they all fit, otherwise as uint32.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        end_id: int,
        by_word: bool = False,
    ):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self.id_type = "<u2" if max_token_id < 2**16 else "<u4"
        self._end = np.array([end_id], self.id_type).tobytes()
        self._by_word = by_word
        self._tokenizer = WorkerCachedBroadcast(
            spark, _PackingTokenizer, tokenizer_json, np.dtype(self.id_type).char
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token IDs of each text, packed as ``id_type``."""
        tokenizer = self._tokenizer.get()
        encoded = (
            tokenizer.encode_by_word(texts)
            if self._by_word
            else tokenizer.encode(texts.to_pylist())
        )
        return [ids + self._end for ids in encoded]


class _PackingTokenizer:
    def __init__(self, tokenizer_json: str, type_code: str):
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._type_code = type_code
        self._forget()
        normalizer = self._tokenizer.normalizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        lowercases_input = (
            normalizer is not None
            and normalizer.normalize_str(ascii_uppercase) == ascii_uppercase.lower()
        )
        self._ignores_case = lowercases_input and not any(
            token.content.isalpha() for token in added_tokens
        )
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        encoded = (ids for batch in _batch_texts(texts) for ids in self._ids(batch))
        return [struct.pack(f"<{len(ids)}{self._type_code}", *ids) for ids in encoded]

    def encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = Words.of(texts)
        raw_stems = _extract_stems(words.distinct)
        stems = (
            (pc.ascii_lower(raw_stems) if self._ignores_case else raw_stems)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = self._remembered(stems, self._encode_together)
        suffixed_indices = pc.indices_nonzero(pc.not_equal(raw_stems, words.distinct))
        indices = suffixed_indices.to_numpy().tolist()
        suffixed_words = words.distinct.take(suffixed_indices).to_numpy(
            zero_copy_only=False
        )
        suffixes = [word[len(stems[i]) :] for i, word in zip(indices, suffixed_words)]
        for i, ids in zip(indices, self._remembered(suffixes, self.encode)):
            encoded[i] += ids
        ids_per_text = pa.ListArray.from_arrays(
            offsets(words.lengths), pa.array(encoded, pa.binary()).take(words.codes)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _remembered(
        self, words: list[str], encode_fn: Callable[[list[str]], list[bytes]]
    ) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        if self._known_bytes > _MEMORY_BYTES:
            self._forget()
        uncached_words = list({words[i] for i in miss_indices})
        self._known.update(zip(uncached_words, encode_fn(uncached_words)))
        self._known_bytes += _ENTRY_BYTES * len(uncached_words) + 2 * sum(
            map(len, uncached_words)
        )
        for i in miss_indices:
            encoded[i] = self._known[words[i]]
        return encoded

    def _forget(self) -> None:
        # Pre-cache the empty string: it has no end-of-word token, so it must not be encoded with other words.
        self._known, self._known_bytes = {"": b""}, 0

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words as one string for speed, or individually if end-of-word tokens cannot split the result."""
        if not self._ends_word.any():
            return self.encode(words)
        encoded = []
        for batch in _batch_texts(words):
            ids = np.array(self._ids([" ".join(batch)])[0], f"<{self._type_code}")
            lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
            ids_per_word = to_binary_array(ids, lengths).to_numpy(zero_copy_only=False)
            encoded.extend(
                ids_per_word if len(ids_per_word) == len(batch) else self.encode(batch)
            )
        return encoded

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _extract_stems(words: pa.Array) -> pa.Array:
    """Strip trailing punctuation from alphabetic words to reduce cardinality. Other words get an empty stem.

    Punctuation is only split off after a Latin-1 letter. Some other letters normalize to a letter and
    a combining mark, which would be tokenized with the punctuation.
    """
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_safe_to_split = pc.or_(
        pc.equal(stripped, words),
        pc.less_equal(pc.utf8_slice_codeunits(stripped, -1), "\xff"),
    )
    return pc.if_else(
        pc.and_(pc.utf8_is_alpha(stripped), is_safe_to_split), stripped, ""
    )


def _batch_texts(texts: list[str]) -> Iterator[list[str]]:
    return (
        texts[start : start + _ENCODE_BATCH_SIZE]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
    )
