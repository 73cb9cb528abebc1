"""Test segment-tree BPE encoding against tiktoken, and decoding against the original bytes."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from funnelworks.llm import segments
from funnelworks.llm.byte_bpe import BytePairCodec, RankSegmentTrees, encode_and_decode
from funnelworks.llm.queries import RANK_FILE, resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, documents, generate_text

EDGE_CASE_CHARS = [
    *"ast'. 1\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200bé×ж漢あ🎬½\u0301"
]
EDGE_CASE_CHARS += ["  ", "'ll", " the", "aaaa", "_$"]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_rank_file(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def encoder(codec):
    return codec.segment_encoder()


def test_segment_trees_return_leftmost_minimum_after_each_update():
    rng = np.random.default_rng(0)
    ranks = rng.integers(0, 6, (20, 16))
    rows = np.arange(20)
    trees = RankSegmentTrees(ranks)
    for _ in range(100):
        assert np.array_equal(
            trees.minimum(rows), [ranks.min(axis=1), ranks.argmin(axis=1)]
        )
        positions = rng.integers(0, 16, 20)
        new_ranks = rng.integers(0, 9, 20)
        ranks[rows, positions] = new_ranks
        trees.update(rows, positions, new_ranks)


@settings(max_examples=600)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_matches_tiktoken_on_mixed_whitespace_letters_and_contractions(
    encoder, tiktoken_ids, texts
):
    [(ids, offsets)] = encoder.encode(pa.array(texts))
    assert [tuple(ids[a:b]) for a, b in pairwise(offsets)] == [
        tiktoken_ids(text) for text in texts
    ]


def test_matches_tiktoken_on_every_code_point(encoder, tiktoken_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    chunks = (
        characters[start : start + 4096] for start in range(0, len(characters), 4096)
    )
    texts = [
        "".join(f" {character}'s1{character}" for character in chunk)
        for chunk in chunks
    ]
    encoded = (
        ids[a:b].tolist()
        for ids, offsets in encoder.encode(pa.array(texts))
        for a, b in pairwise(offsets)
    )
    mismatches = [
        text[1]
        for text, ids in zip(texts, encoded, strict=True)
        if tuple(ids) != tiktoken_ids(text)
    ]
    assert mismatches == []


def test_rank_ties_merge_leftmost_and_exact_token_matches_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    [(ids, offsets)] = (
        BytePairCodec(ranks)
        .segment_encoder()
        .encode(pa.array(["aaaaa", "xyz", "xyzz"]))
    )
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        [256, 256, 97],
        [257],
        list(b"xyzz"),
    ]


def test_reencodes_words_evicted_from_cache(codec, tiktoken_ids, monkeypatch):
    monkeypatch.setattr(segments, "_REMEMBERED_BYTES", 200)
    small_cache_encoder = codec.segment_encoder()
    for text in (
        generate_text(1, 300),
        generate_text(2, 300),
        generate_text(1, 300),
        "",
    ):
        [(ids, _)] = small_cache_encoder.encode(pa.array([text]))
        assert tuple(ids) == tiktoken_ids(text)


def test_round_trips_edge_case_rows(spark, codec, tiktoken_ids):
    rows = make_edge_case_rows()
    result = encode_and_decode(documents(spark, rows), codec).collect()
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.n_tokens, bytes(row.decoded))
        for row in result
    ) == Counter(
        (doc_id, tiktoken_ids(text), len(tiktoken_ids(text)), (text or "").encode())
        for doc_id, text in rows
    )
    assert encode_and_decode(documents(spark, []), codec).collect() == []


def test_invalid_utf8_encodes_as_replacement_character(spark, codec, tiktoken_ids):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'6162FF2063' AS string) AS text")
    assert tuple(invalid_df.select(codec.encode()).first()[0]) == tiktoken_ids(
        "ab\ufffd c"
    )


def test_decode_returns_empty_for_null_and_raises_on_unknown_id(spark, codec):
    assert (
        spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
        .select(codec.decode("ids"))
        .first()[0]
        == b""
    )
    with pytest.raises(PythonException, match="Index"):
        spark.sql("SELECT array(1, 99999) AS ids").select(codec.decode("ids")).collect()
