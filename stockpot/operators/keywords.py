"""Ingredient vocabulary and single-pass keyword matching.

The ingredient list is manually maintained and doesn't grow with the archive. It is shipped to each task,
which builds an Aho-Corasick automaton from it, avoiding a join with the records.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, get
from pyspark.sql.types import ArrayType, LongType

from stockpot.functions.expressions import collection_literal
from stockpot.sources.tables import read_table

MAX_BYTES_SETTING = "spark.stockpot.ingredientList.maxBytes"
DEFAULT_MAX_BYTES = 16 * 2**20

# (start offset, end offset, keyword index) of a match within a line.
KeywordMatch = tuple[int, int, int]


@dataclass(frozen=True)
class KeywordEntry:
    """One row of the ingredient list, with its keyword lowercased."""

    keyword_id: int
    keyword: str | None
    parent_id: int | None = None


class Vocabulary:
    """The distinct lowercase keywords of the ingredient list, indexed in code point order.

    Search methods take cleaned text and return a sorted array of distinct indices, which is empty for null input.
    """

    def __init__(self, entries: Iterable[KeywordEntry]):
        self.entries = list(entries)
        self.keywords = sorted(
            {entry.keyword for entry in self.entries if entry.keyword}
        )
        self.numbers = {keyword: index for index, keyword in enumerate(self.keywords)}

    def __len__(self) -> int:
        return len(self.keywords)

    def keyword(self, index: Column | str) -> Column:
        """Return the keyword at ``index``."""
        return _get_element(collection_literal(self.keywords, "array<string>"), index)

    def group_id(self, group_index: Column | str) -> Column:
        """Return the ``keyword_id`` of the root entry of a group found by ``food_groups``."""
        return _get_element(
            collection_literal(
                [entry.keyword_id for entry in self.entries], "array<bigint>"
            ),
            group_index,
        )

    def parents(self, index: Column | str) -> Column:
        """Return the IDs of the direct parent groups of the keyword at ``index``."""
        parent_ids = [[] for _ in self.keywords]
        for entry in self.entries:
            if entry.keyword and entry.parent_id is not None:
                parent_ids[self.numbers[entry.keyword]].append(entry.parent_id)
        return _get_element(
            collection_literal(parent_ids, "array<array<bigint>>"), index
        )

    def substrings(self, cleaned_text: Column) -> Column:
        """Find the keywords that occur as substrings of the text."""
        return self._search(
            cleaned_text, lambda line, hits: [index for _, _, index in hits]
        )

    def substrings_and_words(self, cleaned_text: Column) -> Column:
        """Find substring matches, and additionally emit whole-word matches as ``len(self) + index``."""
        offset = len(self)

        def select_indices(line: str, hits: list[KeywordMatch]) -> list[int]:
            return [index for _, _, index in hits] + [
                offset + index for _, _, index in _filter_whole_word_matches(line, hits)
            ]

        return self._search(cleaned_text, select_indices)

    def foods(self, cleaned_text: Column) -> Column:
        """Find the longest non-overlapping whole-word matches, so "olive oil" does not also match "oil"."""
        return self._search(cleaned_text, _select_longest_matches)

    def first_food(self, line: Column) -> Column:
        """Return the keyword index of the first ``foods`` match in a single line, ignoring accents, or null if none."""
        return get(
            self._search(
                line,
                lambda text, hits: _select_longest_matches(text, hits)[:1],
                _strip_accents,
            ),
            0,
        )

    def food_groups(self, cleaned_text: Column) -> Column:
        """Find the groups with a keyword in the text. A group consists of an entry and all its descendants."""
        groups = self._groups_by_number()
        return self._search(
            cleaned_text,
            lambda line, hits: [
                group for _, _, index in hits for group in groups[index]
            ],
        )

    def _groups_by_number(self) -> list[set[int]]:
        """Return the positions of each keyword's entries and their ancestors. The hierarchy may contain cycles."""
        positions = {
            entry.keyword_id: position for position, entry in enumerate(self.entries)
        }
        groups = [set() for _ in self.keywords]
        for position, entry in enumerate(self.entries):
            if entry.keyword:
                visited = groups[self.numbers[entry.keyword]]
                current = position
                while current is not None and current not in visited:
                    visited.add(current)
                    current = positions.get(self.entries[current].parent_id)
        return groups

    def _search(
        self,
        cleaned_text: Column,
        selector: Callable[[str, list[KeywordMatch]], list[int]],
        normalize: Callable[[str], str] = str,
    ) -> Column:
        """Apply ``selector`` to each line's matches and union the results. Lines often repeat, so tasks use an LRU cache."""
        keywords = list(map(normalize, self.keywords))
        max_splits = 0 if any("\n" in keyword for keyword in keywords) else None

        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            find_matches = _build_keyword_matcher(keywords)
            match_line = lru_cache(2**16)(
                lambda line: selector(
                    normalized := normalize(line), find_matches(normalized)
                )
            )
            for texts in batches:
                yield _union_line_ids(
                    pc.split_pattern(texts.fill_null(""), "\n", max_splits=max_splits),
                    match_line,
                )

        return arrow_udf(search, ArrayType(LongType()))(cleaned_text)


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the ingredient list, raising ``ValueError`` if it is too large to ship to every task."""
    entries = read_table(spark, data_dir, "ingredient_keywords")
    max_bytes = int(spark.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))
    [(n_bytes,)] = entries.selectExpr(
        "zeroifnull(sum(48 + zeroifnull(octet_length(keyword))))"
    ).collect()
    if n_bytes > max_bytes:
        raise ValueError(
            f"the ingredient list takes {n_bytes} bytes, and {MAX_BYTES_SETTING} is {max_bytes}"
        )
    rows = entries.collect()
    return Vocabulary(
        KeywordEntry(row.keyword_id, row.keyword and row.keyword.lower(), row.parent_id)
        for row in rows
    )


def _get_element(values: Column, index: Column | str) -> Column:
    return get(values, (col(index) if isinstance(index, str) else index).cast("int"))


def _strip_accents(text: str) -> str:
    if text.isascii():
        return text
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.combining(char)
    )


def _build_keyword_matcher(keywords: list[str]) -> Callable[[str], list[KeywordMatch]]:
    if not keywords:
        return lambda line: []
    automaton = ahocorasick.Automaton()
    for index, keyword in enumerate(keywords):
        automaton.add_word(keyword, (len(keyword), index))
    automaton.make_automaton()
    return lambda line: [
        (last + 1 - length, last + 1, index)
        for last, (length, index) in automaton.iter(line)
    ]


def _filter_whole_word_matches(
    line: str, hits: list[KeywordMatch]
) -> list[KeywordMatch]:
    """Return the matches that are not immediately preceded or followed by a letter."""
    return [
        hit
        for hit in hits
        if not (
            line[hit[0] - 1 : hit[0]].isalpha() or line[hit[1] : hit[1] + 1].isalpha()
        )
    ]


def _select_longest_matches(line: str, hits: list[KeywordMatch]) -> list[int]:
    """Return the keyword indices of the leftmost-longest, non-overlapping whole-word matches."""
    indices, prev_end = [], 0
    for start, end, index in sorted(
        _filter_whole_word_matches(line, hits), key=lambda hit: (hit[0], -hit[1])
    ):
        if start >= prev_end:
            indices.append(index)
            prev_end = end
    return indices


def _union_line_ids(
    lines: pa.ListArray, match_line: Callable[[str], list[int]]
) -> pa.ListArray:
    """Return the sorted, distinct indices matched across all lines of each text."""
    encoded = lines.flatten().dictionary_encode()
    distinct_lines = encoded.dictionary.to_numpy(zero_copy_only=False)
    line_matches = pa.array(map(match_line, distinct_lines), pa.list_(pa.int64())).take(
        encoded.indices
    )
    text_indices = (
        pc.list_parent_indices(lines)
        .take(pc.list_parent_indices(line_matches))
        .to_numpy()
    )
    pairs = np.sort(text_indices << 32 | line_matches.flatten().to_numpy())
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.searchsorted(pairs, np.arange(len(lines) + 1) << 32)
    return pa.ListArray.from_arrays(offsets, pairs & 0xFFFFFFFF)
