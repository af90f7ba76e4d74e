"""Encode, decode and edit DataFrame text with a byte-level BPE vocabulary, without a shuffle."""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, greatest, least, lit

from stockpot.llm.prefix_bpe import DEFAULT_CACHE_SIZE, SPLIT_PATTERN, PrefixBpe
from stockpot.llm.tasks import (
    WorkerCachedBroadcast,
    map_texts,
    sanitize_text,
    with_struct_fields,
)

_ENCODED_ARROW_TYPE = pa.struct([("token_ids", pa.binary()), ("n_tokens", pa.int64())])
_EDITED_ARROW_TYPE = pa.struct(
    [("text", pa.string()), ("last_tokens", pa.binary()), *_ENCODED_ARROW_TYPE]
)
_ENCODED_SCHEMA = "token_ids binary, n_tokens long"
_BATCH_BYTES = 2**20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks tokens for some single bytes")
    return ranks


class ByteTokenizer:
    """Byte-level BPE tokenizer that broadcasts its vocabulary once. ``token_ids`` are packed as little-endian uint32.

    All methods preserve every row, including duplicates, pass other columns through, and overwrite output
    columns that already exist. Null text and null ids are treated as empty. There are no special tokens.
    Each worker caches the ids of up to ``remembered`` pieces, at about 200 bytes per entry.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str,
        pattern: str = SPLIT_PATTERN,
        remembered: int = DEFAULT_CACHE_SIZE,
    ):
        self._bpe = WorkerCachedBroadcast(
            spark, PrefixBpe, read_ranks(ranks_path), pattern, remembered
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each ``text`` without truncation, adding ``token_ids`` and ``n_tokens``."""
        return with_struct_fields(
            docs,
            map_texts(self._encode, sanitize_text(), _ENCODED_SCHEMA, _BATCH_BYTES),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column."""
        return df.withColumn(
            "decoded",
            map_texts(self._decode, coalesce("token_ids", lit(b"")), "binary"),
        )

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """Run ``encode`` and then ``decode`` in a single UDF, for verifying that the round trip is lossless."""
        schema = f"{_ENCODED_SCHEMA}, decoded binary"
        return with_struct_fields(
            docs,
            map_texts(self._encode_and_decode, sanitize_text(), schema, _BATCH_BYTES),
        )

    def with_prefix_tables(self, docs: DataFrame) -> DataFrame:
        """Add ``last_tokens``, the last token of each byte prefix of ``text``, as required by ``apply_edits``."""
        return docs.withColumn(
            "last_tokens", map_texts(self._tables, sanitize_text(), "binary")
        )

    def apply_edits(self, df: DataFrame) -> DataFrame:
        """Replace the code points in ``[edit_start, edit_end)`` of each ``text`` with ``replacement``.

        Updates ``text``, ``last_tokens``, ``token_ids`` and ``n_tokens``, re-encoding only the pieces around the
        edit. Offsets are zero-based and clamped to the text. A null start appends, and a null end inserts.
        """
        length = F.length(sanitize_text())
        start = greatest(least("edit_start", length), lit(0))
        end = least(greatest("edit_end", start), length)
        edit_udf = arrow_udf(
            self._edit, f"text string, last_tokens binary, {_ENCODED_SCHEMA}"
        )
        return with_struct_fields(
            df,
            edit_udf(
                sanitize_text(), "last_tokens", start, end, sanitize_text("replacement")
            ),
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        encoded = map(self._bpe.get().encode, texts.to_pylist())
        return pa.array([(ids, len(ids) // 4) for ids in encoded], _ENCODED_ARROW_TYPE)

    def _decode(self, token_ids: pa.Array) -> pa.Array:
        return self._bpe.get().decode(token_ids.to_pylist())

    def _encode_and_decode(self, texts: pa.Array) -> pa.Array:
        token_ids, n_tokens = self._encode(texts).flatten()
        return pa.StructArray.from_arrays(
            [token_ids, n_tokens, self._decode(token_ids)],
            [*_ENCODED_ARROW_TYPE.names, "decoded"],
        )

    def _tables(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._bpe.get().table(text).tobytes() for text in texts.to_pylist()],
            pa.binary(),
        )

    def _edit(self, batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        bpe = self._bpe.get()
        for columns in batches:
            results = []
            for text, table_bytes, start, end, replacement in zip(
                *(column.to_pylist() for column in columns)
            ):
                prefix_table = (
                    bpe.table(text)
                    if table_bytes is None
                    else np.frombuffer(table_bytes, "<i4")
                )
                edited_text, prefix_table = bpe.edit(
                    text, prefix_table, start, end, replacement
                )
                ids = bpe.ids(prefix_table)
                results.append(
                    (edited_text, prefix_table.tobytes(), ids, len(ids) // 4)
                )
            yield pa.array(results, _EDITED_ARROW_TYPE)
