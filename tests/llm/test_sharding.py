"""Tests for shard assignment, compared with a prefix-sum reference implementation in Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelworks.llm.sharding import assign_shards, text_size, write_shards
from tests.llm.corpora import make_edge_case_rows, counted, documents, generate_text


def expected_shard_positions(rows, num_shards):
    doc_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    total_bytes = sum(size for _, size in doc_sizes)
    offset = 0
    rows_per_shard = Counter()
    positions = Counter()
    for doc_id, size in sorted(
        doc_sizes, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    ):
        shard = (2 * offset + size) * num_shards // (2 * total_bytes)
        positions[doc_id, size, shard, rows_per_shard[shard]] += 1
        offset, rows_per_shard[shard] = offset + size, rows_per_shard[shard] + 1
    return positions


@pytest.mark.parametrize("shards", [1, 8, 1000])
def test_assigns_rows_to_shards_by_byte_midpoint(spark, many_partitions, shards):
    rows = [
        (i * 37 % 400, generate_text(i, i)) for i in range(400)
    ] + make_edge_case_rows()
    sharded_df = assign_shards(documents(spark, rows), shards)
    assert counted(
        sharded_df.select("doc_id", text_size(), "shard", "slot")
    ) == expected_shard_positions(rows, shards)
    assert counted(sharded_df, "size", "part", "row") == {
        ("own size", "own part", "own row"): len(rows)
    }


def test_written_shards_are_balanced_contiguous_id_ranges(
    spark, many_partitions, tmp_path
):
    rows = [(doc_id, "x" * (doc_id % 100)) for doc_id in range(2000)]
    write_shards(documents(spark, rows), 4, str(tmp_path / "shards"))
    by_shard = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard")
    shard_stats = sorted(
        by_shard.agg(F.min("doc_id"), F.max("doc_id"), F.sum(text_size())).collect()
    )
    assert shard_stats == [
        (shard, 500 * shard, 500 * shard + 499, 25_250) for shard in range(4)
    ]


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
