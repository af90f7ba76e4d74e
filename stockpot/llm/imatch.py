"""I-Match document fingerprints, using only built-in Spark functions.

Based on Chowdhury et al. (TOIS 2002) and Kołcz, Chowdhury and Alspector (KDD 2004). The lexicon contains
the terms that are neither rare nor common. A signature is the hash of a text's sorted, distinct
lexicon terms, so typos, serial numbers, stop words and word order do not change it. Additional
signatures over random subsets of the lexicon are unaffected by edits to terms outside the subset. The
subsets range from 1/2 to 1/256 of the lexicon, so the more two texts differ, the fewer signatures match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stockpot.functions.expressions import quoted
from stockpot.operators.joins import lookup_join
from stockpot.sources.scratch import SizedTable, store_with_stats

# A term belongs to a subset if its hash ANDed with the subset's mask is zero.
SUBSET_MASKS = [
    (2**bits - 1) << (8 * family) for bits in range(1, 9) for family in range(4)
]

_FULL_SIGNATURE_DIGITS = 16
_SUBSET_SIGNATURE_DIGITS = 8
_EMPTY_SIGNATURE = "-" * _SUBSET_SIGNATURE_DIGITS


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = (0.2, 0.8)
) -> SizedTable:
    """Materialize the hash of each ``term`` whose normalized IDF, log(N / df) / log(N), is in ``idf_range`` (inclusive).

    Terms are lowercased runs of letters, marks and digits. N is the row count, including null texts and duplicates.
    """
    n_docs = docs.count()
    max_doc_freq, min_doc_freq = (n_docs ** (1 - idf) for idf in idf_range)
    terms = docs.select(explode(_extract_terms(col("text"))).alias("word")).select(
        xxhash64("word").alias("term")
    )
    in_range = col("count").between(
        min_doc_freq * (1 - 1e-12), max_doc_freq * (1 + 1e-12)
    )
    return store_with_stats(
        terms.groupBy("term").count().filter(in_range).select("term"), "lexicon"
    )


def compute_fingerprints(
    docs: DataFrame, lexicon: SizedTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint`` of each full ``text``. Other columns are ignored.

    A fingerprint is 16 hex digits for the full lexicon, then 8 for each subset, or dashes if the text
    has no term in that subset. Texts with no lexicon terms fall back to a content hash so that they
    do not all collide. Null text is treated as empty. Rows are deduplicated on keys and text.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        *map(quoted, keys), xxhash64(text), _extract_terms(text)
    ).toDF(*key_aliases, "content", "words")
    words = tokenized.select(
        *key_aliases, "content", posexplode_outer("words").alias("place", "word")
    )
    lexicon_lookup = SizedTable(
        lexicon.rows.withColumn("known", col("term")),
        lexicon.n_rows,
        2 * lexicon.n_bytes,
    )
    terms = words.withColumn("term", xxhash64("word")).drop("word")
    joined_terms = lookup_join(
        terms,
        lexicon_lookup,
        "term",
        spread_by=", ".join([*key_aliases, "content"]),
        how="left",
    )
    # Always keep the first word so that documents with no lexicon terms are not dropped.
    filtered_terms = joined_terms.filter("known IS NOT NULL OR coalesce(place, 0) = 0")
    doc_terms = filtered_terms.groupBy(*key_aliases, "content").agg(
        sort_array(collect_set("known")).alias("terms")
    )

    full_signature = when(size("terms") > 0, xxhash64("terms")).otherwise(
        col("content")
    )
    masks = array(*(lit(mask).cast("long") for mask in SUBSET_MASKS))
    subsets = transform(
        masks, lambda mask: F.filter("terms", lambda term: term.bitwiseAND(mask) == 0)
    )
    fingerprint = concat(
        _to_padded_hex(full_signature, _FULL_SIGNATURE_DIGITS),
        array_join(transform(subsets, _subset_signature), ""),
    )
    return doc_terms.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of signatures that match between two fingerprints, ignoring those empty in both."""
    matches = zip_with(
        _split_signatures(left),
        _split_signatures(right),
        lambda a, b: when((a != _EMPTY_SIGNATURE) | (b != _EMPTY_SIGNATURE), a == b),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def _extract_terms(text: Column) -> Column:
    return array_remove(array_distinct(split(lower(text), r"[^\p{L}\p{M}\p{N}]+")), "")


def _subset_signature(terms: Column) -> Column:
    short_hash = shiftrightunsigned(xxhash64(terms), 64 - 4 * _SUBSET_SIGNATURE_DIGITS)
    return when(
        size(terms) > 0, _to_padded_hex(short_hash, _SUBSET_SIGNATURE_DIGITS)
    ).otherwise(_EMPTY_SIGNATURE)


def _to_padded_hex(value: Column, n_digits: int) -> Column:
    return lpad(F.hex(value), n_digits, "0")


def _split_signatures(fingerprint: Column) -> Column:
    return regexp_extract_all(
        fingerprint,
        lit(f"^.{{{_FULL_SIGNATURE_DIGITS}}}|.{{{_SUBSET_SIGNATURE_DIGITS}}}"),
        0,
    )
