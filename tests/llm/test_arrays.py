import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stockpot.llm.arrays import pack_columns, slice_by_size, unpack
from stockpot.llm.texts import CharacterNormalizer, Words, hash_words


@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300), st.just(0))
    )
)
def test_pack_columns_round_trips(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(unpack(pack_columns(*columns)), columns)


def test_slices_cover_all_items_and_only_single_item_slices_exceed_limit():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


def test_words_split_on_ascii_whitespace_only():
    words = Words.of(pa.array(["skipped", " a\x0bb\x0c a ", "", "c\xa0d\x1ce"])[1:])
    assert words.distinct.take(words.codes).to_pylist() == [
        "a",
        "b",
        "a",
        "c\xa0d\x1ce",
    ]
    assert words.lengths.tolist() == [3, 0, 1]


@given(
    st.lists(
        st.lists(
            st.one_of(*map(st.just, [*"aAÉé\0 \t\r\x08\x0e", "x" * 7, "y" * 31]))
        ).map("".join)
    )
)
def test_word_hashes_match_iff_words_match_ignoring_ascii_case(texts):
    hashes, lengths = hash_words(pa.array(texts, pa.string()))
    words_per_text = [text.encode().lower().split() for text in texts]
    assert lengths.tolist() == list(map(len, words_per_text))
    pairs = set(
        zip(
            hashes.tolist(),
            (word for words in words_per_text for word in words),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


def test_normalizer_lowercases_and_keeps_letters_marks_and_digits():
    code_points, offsets = CharacterNormalizer().fold(["É,\x00 é-4!", "", "?"], gap=2)
    assert "".join(map(chr, code_points)) == " é é 4 \0\0 \0\0 \0\0"
    assert offsets.tolist() == [0, 10, 13, 16]
