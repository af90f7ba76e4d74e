"""Benchmark decontamination: find and drop documents that contain exact or fuzzy matches of benchmark items.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and matched in one
pass over the documents, which are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, size, xxhash64

from stockpot.llm.qgram_search import PassageIndex
from stockpot.llm.tasks import WorkerCachedBroadcast, map_texts, sanitize_text
from stockpot.sources.scratch import store, store_with_stats

BLOCK_BYTES = 2 * 2**20

_BATCH_BYTES = 2**20
_QUOTES_SCHEMA = "array<struct<item_id: long, matched_chars: long, n_edits: long>>"
_QUOTES_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("matched_chars", pa.int64()),
            ("n_edits", pa.int64()),
        ]
    )
)


@dataclass(frozen=True)
class QuoteRule:
    """Thresholds for matching an item. Matching ignores case and collapses runs of spaces and punctuation to one space.

    A passage is the whole item, or any substring of it with at least ``passage_chars`` characters. A text
    matches the item if it contains any passage with at most ``edit_percent`` edits per 100 characters. Items shorter
    than ``min_chars``, such as "yes", null and empty items, are not evidence of contamination and never match.
    """

    edit_percent: int = 10
    passage_chars: int = 100
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not 0 <= self.edit_percent < 100 or self.passage_chars < 1:
            raise ValueError(
                "edit_percent must be from 0 to 99, and passage_chars positive"
            )


def find_quotes(
    docs: DataFrame, benchmark: DataFrame, rule: QuoteRule = QuoteRule()
) -> DataFrame:
    """Return one row per document and benchmark item matched anywhere in its ``text``.

    Columns: ``doc_id``, ``item_id``, and the ``matched_chars`` and ``n_edits`` of the passage that is furthest
    under its edit budget. For a verbatim excerpt of at least ``passage_chars``, that is the entire excerpt.
    Null and empty texts never match. Duplicate documents are each reported; duplicate items are deduplicated.
    Null ids are reported as null, and other columns are ignored.
    """
    return reduce(
        DataFrame.union,
        (
            docs.select("doc_id", inline(matches))
            for matches in _build_search_columns(benchmark, rule)
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: QuoteRule = QuoteRule()
) -> DataFrame:
    """Drop the rows that match any benchmark item and return the rest unchanged."""
    for block_index, matches in enumerate(_build_search_columns(benchmark, rule)):
        # Materialize between blocks so that a worker holds only one index in memory at a time.
        docs = (store(docs, "decontaminated") if block_index else docs).filter(
            size(matches) == 0
        )
    return docs


def _build_search_columns(benchmark: DataFrame, rule: QuoteRule) -> Iterator[Column]:
    """Yield one array column per benchmark block, listing that block's matches in the ``text`` column."""
    distinct_items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    items = store_with_stats(distinct_items, "benchmark")
    n_blocks = items.n_bytes // BLOCK_BYTES + 1
    for block_index in range(n_blocks):
        block = items.rows.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        ).toArrow()
        searcher = WorkerCachedBroadcast(
            benchmark.sparkSession,
            partial(_QuoteSearcher, rule),
            *block.to_pydict().values()
        )
        yield map_texts(
            partial(_search, searcher), sanitize_text(), _QUOTES_SCHEMA, _BATCH_BYTES
        )


class _QuoteSearcher:
    def __init__(
        self, rule: QuoteRule, item_ids: list[int | None], item_texts: list[str]
    ):
        self._item_ids = item_ids
        self._index = PassageIndex(item_texts, *astuple(rule))

    def quotes(self, texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for (text_index, item_index), match_stats in self._index.search(
            texts.to_pylist()
        ).items():
            matches[text_index].append((self._item_ids[item_index], *match_stats))
        return pa.array(matches, _QUOTES_ARROW_TYPE)


def _search(
    searcher: WorkerCachedBroadcast[_QuoteSearcher], texts: pa.Array
) -> pa.Array:
    return searcher.get().quotes(texts)
