"""Tests for word tokenization, word hashing and text chunking."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelworks.llm.arrays import iter_text_chunks
from funnelworks.llm.words import Words, alphanumeric, hash_whitespace_words
from tests.llm.corpora import lower_ascii, split_words

TEXTS = st.lists(
    st.text("aAb0\x00é🎬 \n\x0b_,\u00a0", max_size=40), min_size=1, max_size=8
)


@settings(max_examples=200)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, bounds = hash_whitespace_words([pa.array(["before", *texts])[1:]])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(bounds).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        *["x" * i + "y" + "x" * (39 - i) for i in range(40)],
    ]
    assert len(
        set(hash_whitespace_words([pa.array([" ".join(words)], pa.large_string())])[0])
    ) == len(words)


@settings(max_examples=100)
@given(TEXTS)
def test_alphanumeric_words(texts):
    words = Words.of(pa.array(texts), alphanumeric)
    expected = [
        word
        for text in texts
        for word in re.findall("[a-z0-9\x80-\U0010ffff]+", lower_ascii(text))
    ]
    assert words.take(np.arange(words.bounds[-1])).to_pylist() == expected


def test_chunking_preserves_text_boundaries_and_order():
    texts = ["x" * size for size in (0, 5000, 1, 300, 0, 900, 900, 900)]
    chunks = [
        chunk.to_pylist()
        for chunk in iter_text_chunks(
            [pa.array(texts), pa.array([], pa.string())], 1000
        )
    ]
    assert len(chunks) > 2
    assert sum(chunks, []) == texts
