"""Tests for the helpers that convert text batches into blocks, word hashes and packed columns."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.arrays import pack, pack_by_label, row_sums, batch_slices, unpack
from tallyworks.llm.texts import blocks, normalize_texts, hash_words


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("ab é\x00.", max_size=40) | st.text("ab", min_size=7, max_size=26),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall("[abé]+", text) for text in texts]
    hashes, offsets = hash_words(pa.array(texts))
    assert np.diff(offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_normalization_ignores_case_and_punctuation_and_splits_cjk_characters():
    hashes, offsets = hash_words(
        normalize_texts(pa.array(["«Straße»—ÉTÉ 日本。", "STRASSE, été: 日 本"]))
    )
    assert offsets.tolist() == [0, 4, 8] and hashes[:4].tolist() == hashes[4:].tolist()


def test_blocks_cover_all_rows_and_replace_nulls_and_invalid_utf8():
    raw_texts = pa.array([b"ok", None, b"cut \xc3", b"x" * 999, b""]).view(pa.string())
    actual = list(blocks(raw_texts, 400))
    assert [row_slice for row_slice, _ in actual] == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert actual[0][1].to_pylist() == ["ok", "", "cut �"]


def test_packed_columns_support_slicing_and_empty_rows():
    values, offsets = unpack(
        pack(np.arange(5.0), np.array([0, 2, 2, 5, 5]))[1:], np.float64
    )
    assert row_sums(values, offsets).tolist() == [0, 9, 0]
    labels, (packed,) = pack_by_label(
        np.array([70_000, 2, 70_000]), np.array([1, 2, 3], np.uint8)
    )
    assert dict(zip(labels.tolist(), packed.to_pylist())) == {
        2: b"\x02",
        70_000: b"\x01\x03",
    }
    assert list(batch_slices(np.array([], np.int64), 5)) == []
