"""Format-preserving pseudonymization of PII in text.

Masking would teach a model to emit ``<CARD>`` and break the link between mentions of the same value.
Instead, a keyed permutation replaces each valid value with another valid value of the same format.
The mapping is one-to-one and consistent across documents, and needs no lookup table or shuffle.
Anyone with the key can reverse it, so keep the key secret.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, make_valid_utf8, sha2, substring

from stockpot.llm.feistel import FeistelCipher
from stockpot.llm.personal_data import PII_FORMATS
from stockpot.llm.tasks import map_texts, with_struct_fields

_SCHEMA = "text string, pseudonyms array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def pseudonymize(docs_df: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize PII in the ``text`` column and record the replaced spans in ``pseudonyms``.

    Covers card numbers, IBANs, social security and phone numbers, IPv4 and email addresses, and dates
    from 1900 to 2099. Matches that fail checksum or range validation are left unchanged. Each span has
    a ``kind`` and zero-based ``start`` and ``end`` code point offsets into the new text. Null text stays null
    and has no spans. All rows and other columns are preserved; an existing ``pseudonyms`` column is overwritten.
    """
    if not key:
        raise ValueError("the key must not be empty")
    transform_batch = partial(_pseudonymize_batch, cipher=FeistelCipher(key))
    return with_struct_fields(
        docs_df, map_texts(transform_batch, make_valid_utf8("text"), _SCHEMA)
    )


def derive_corpus_key(docs_df: DataFrame) -> bytes:
    """Derive a key from all texts, independent of row order. Reproducing it requires the entire raw corpus.

    Any change to the corpus changes the key. To link values across corpora, supply your own key.
    """
    digests_df = docs_df.select(sha2("text", 256).alias("digest"))
    digest_chunks = (
        conv(substring("digest", start, 16), 16, 10).cast("decimal(38, 0)")
        for start in range(1, 64, 16)
    )
    return " ".join(
        map(str, digests_df.agg(*map(F.sum, digest_chunks)).first())
    ).encode()


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and its (kind, start, end) spans. If matches overlap, the first is replaced."""
    matches = (
        match for pii_format in PII_FORMATS for match in pii_format.find(text, cipher)
    )
    parts, spans, cursor, length_delta = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(matches, key=lambda match: match[0]):
        if start >= cursor:
            parts += [text[cursor:start], pseudonym]
            spans.append(
                (kind, start + length_delta, start + length_delta + len(pseudonym))
            )
            cursor = end
            length_delta = length_delta + len(pseudonym) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _pseudonymize_batch(texts: pa.Array, cipher: FeistelCipher) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    results = [
        pseudonymize_text(text, cipher) if may_contain_pii else (text, [])
        for text, may_contain_pii in zip(texts.to_pylist(), candidate_mask)
    ]
    return pa.array(
        results, pa.struct([("text", pa.string()), ("pseudonyms", _SPANS_ARROW_TYPE)])
    )
