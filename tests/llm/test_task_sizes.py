"""Tests that partition counts for text shuffles scale with corpus size, regardless of the session config."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from funnelworks.llm import exact_dedup, sharding
from funnelworks.llm.block_counts import (
    BLOCKS_PER_TASK,
    CountedBlocks,
    get_corpus_counts,
)
from funnelworks.llm.corpus import (
    ROW_BYTES,
    estimate_corpus_bytes,
    select_keyed_texts,
    store,
)
from funnelworks.llm.words import hash_whitespace_words
from tests.llm.corpora import counted, documents

ROWS, TEXT_BYTES = 600, 8
TASK_BYTES = 50 * (TEXT_BYTES + ROW_BYTES)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(doc_id, f"the {doc_id // 2:04d}") for doc_id in range(ROWS)]
    )


def track_file_counts(monkeypatch, module):
    """Patch the module's `store` and return a list that records each call's file count (one file per write task)."""
    file_counts = []

    def store_spy(df, purpose):
        stored_df = store(df, purpose)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    monkeypatch.setattr(module, "store", store_spy)
    return file_counts


def test_estimates_corpus_bytes_with_and_without_text_column(spark, docs):
    assert estimate_corpus_bytes(docs) == ROWS * (TEXT_BYTES + ROW_BYTES)
    assert estimate_corpus_bytes(docs.drop("text")) == ROWS * ROW_BYTES
    assert estimate_corpus_bytes(documents(spark, [])) == 0


def test_sharding_sort_partitions_scale_with_corpus_size(docs, monkeypatch):
    file_counts = track_file_counts(monkeypatch, sharding)
    sharded_df = sharding.assign_shards(docs, 3, task_bytes=TASK_BYTES)
    assert counted(sharded_df, "doc_id", "shard", "slot") == {
        (doc_id, *divmod(doc_id, 200)): 1 for doc_id in range(ROWS)
    }
    assert file_counts[0] >= 12


def test_exact_dedup_sort_partitions_scale_with_corpus_size(docs, monkeypatch):
    file_counts = track_file_counts(monkeypatch, exact_dedup)
    groups_df = exact_dedup.find_exact_duplicates(
        docs, block_bytes=4, task_bytes=TASK_BYTES
    )
    assert counted(groups_df, "doc_id", "keep_id") == {
        (doc_id, doc_id | 1): 1 for doc_id in range(ROWS)
    }
    assert file_counts[0] >= 12 and file_counts[1] >= 22


def test_count_shuffle_scales_partitions_and_counts_each_block_once(spark, docs):
    rows_counted = spark.sparkContext.accumulator(0)

    def count_words(block):
        rows_counted.add(len(block))
        return [
            np.unique(
                hash_whitespace_words(block["text"].chunks)[0], return_counts=True
            )
        ]

    def summarize_block(block, lookups):
        total_words = lookups["words"][0]["occurrences"].as_py()
        stats = [
            TaskContext.get().partitionId(),
            get_corpus_counts(lookups, 0).max(),
            total_words,
        ]
        return pa.table([[value] for value in stats], ["task", "commonest", "words"])

    blocks = CountedBlocks(select_keyed_texts(docs), 11 * BLOCKS_PER_TASK, count_words)
    summary_df = blocks.apply(
        summarize_block, "task long, commonest long, words long", words=blocks.totals(0)
    )
    summaries = set(counted(summary_df))
    assert len(summaries) >= 11 and {summary[1:] for summary in summaries} == {
        (ROWS, 2 * ROWS)
    }
    assert rows_counted.value == ROWS
