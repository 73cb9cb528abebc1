"""Test the distributed corpus count exchange against counts computed locally."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from funnelworks.llm.block_counts import (
    BLOCK_BYTES,
    CountedBlocks,
    get_corpus_counts,
    plan_exchange,
)
from funnelworks.llm.corpus import select_keyed_texts
from funnelworks.llm.words import hash_whitespace_words
from tests.llm.corpora import make_edge_case_rows, documents, generate_text, split_words

NUM_BLOCKS = 23


def count_words(spark, rows, max_fan_out):
    """Count words per block: kind 0 holds each word's occurrence count, and kind 1 holds twice that count."""

    def count_block(block):
        keys, counts = np.unique(
            hash_whitespace_words(block["text"].chunks)[0], return_counts=True
        )
        return [(keys, counts), (keys, 2 * counts)]

    return CountedBlocks(
        select_keyed_texts(documents(spark, rows)), NUM_BLOCKS, count_block, max_fan_out
    )


@pytest.mark.parametrize("max_fan_out", [3, 5, NUM_BLOCKS])
def test_blocks_receive_exact_totals_at_any_exchange_depth(spark, max_fan_out):
    def emit_counts(block, responses):
        keys = np.unique(hash_whitespace_words(block["text"].chunks)[0]).view(np.int64)
        vocab_sizes = np.full(
            len(keys), responses["words"][0]["counted_keys"].as_py() if len(keys) else 0
        )
        columns = [
            keys,
            get_corpus_counts(responses, 0),
            get_corpus_counts(responses, 1),
            vocab_sizes,
        ]
        return pa.table(columns, ["key", "once", "twice", "known"])

    rows = [
        (doc_id, f"the {generate_text(doc_id, doc_id)}") for doc_id in range(30)
    ] + make_edge_case_rows()
    rows += [(doc_id, None) for doc_id in range(100, 160)]
    blocks = count_words(spark, rows, max_fan_out)
    result_df = blocks.apply(
        emit_counts,
        "key long, once long, twice long, known long",
        words=blocks.totals(0),
    )

    totals = Counter(word for _, text in rows for word in split_words(text))
    keys = hash_whitespace_words([pa.array(list(totals))])[0].view(np.int64).tolist()
    expected = {
        (key, total, 2 * total, len(totals))
        for key, total in zip(keys, totals.values(), strict=True)
    }
    assert set(map(tuple, result_df.collect())) == expected


def test_hot_key_bucket_size_is_bounded_by_fan_out(spark):
    blocks = count_words(
        spark, [(doc_id, "the") for doc_id in range(500)], max_fan_out=3
    )
    assert [
        buckets.count().agg({"count": "max"}).first()[0] for buckets in blocks._levels
    ] == [3, 3, 3]


def test_responses_and_totals_reuse_aggregation_shuffles(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_block(block):
        rows_processed.add(len(block))
        return [
            np.unique(
                hash_whitespace_words(block["text"].chunks)[0], return_counts=True
            )
        ]

    def emit_counts(block, responses):
        return pa.table({"occurrences": [responses["words"][0]["occurrences"].as_py()]})

    texts_df = select_keyed_texts(
        documents(spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(200)])
    )
    blocks = CountedBlocks(texts_df, NUM_BLOCKS, count_block, max_fan_out=5)
    assert set(
        blocks.apply(emit_counts, "occurrences long", words=blocks.totals(0)).collect()
    ) == {(2000,)}
    assert rows_processed.value == 200


def test_two_level_exchange_scales_to_100_terabytes():
    assert [plan_exchange(num_blocks) for num_blocks in (1, 4096, 4097)] == [
        (1, 1),
        (1, 4096),
        (2, 65),
    ]
    assert plan_exchange(10**14 // BLOCK_BYTES) == (2, 3453)
    with pytest.raises(ValueError):
        plan_exchange(5, max_fan_out=1)
