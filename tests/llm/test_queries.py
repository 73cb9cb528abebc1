"""Tests for the corpus queries on the sample tables, compared with SQL definitions or reference libraries."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest

from funnelworks.llm import queries
from funnelworks.sql_definitions import build_definition_sql
from tests.comparison import assert_same_table
from tests.inputs import read_rows, values


@pytest.fixture(scope="module")
def texts(sample_dir):
    return sorted(
        (row["doc_id"], row["text"] or "") for row in read_rows(sample_dir, "documents")
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name",
    ["exact_duplicates", "repeated_lines", "benchmark_overlap", "near_duplicates"],
)
def test_query_matches_sql_definition(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(sample_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(build_definition_sql(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_shard_sizes_are_within_one_document_of_mean(spark, sample_dir, texts):
    sharded = (
        queries.balanced_shards(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    assert sharded.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for _, text in texts
    ]
    assert sharded.shard.is_monotonic_increasing and set(sharded.shard) == set(range(8))
    assert sharded.slot.tolist() == sharded.groupby("shard").cumcount().tolist()
    assert (
        sharded.groupby("shard")["size"].sum() - sharded["size"].sum() / 8
    ).abs().max() < sharded["size"].max()


def test_url_classifier_mostly_agrees_with_rules(spark, large_dir):
    classified = queries.url_verdicts(spark, large_dir).toPandas()
    rule_matches = classified[classified.rule.notna()]
    assert sorted(classified.page_id) == sorted(
        row["page_id"] for row in read_rows(large_dir, "pages")
    )
    assert (
        (rule_matches.block_probability > 0.5) == (rule_matches.verdict == "block")
    ).mean() > 0.9


def test_language_model_trains_on_all_but_held_out_fold(spark, sample_dir, texts):
    scores = (
        queries.language_model_scores(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in texts
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score < 0).all()


def test_bpe_digests(spark, sample_dir, texts, tiktoken_ids):
    encoded = [(doc_id, tiktoken_ids(text), text) for doc_id, text in texts]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert values(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_token_file_checksums(spark, sample_dir, texts, tiktoken_ids):
    expected, start = [], 0
    for doc_id, text in texts:
        ids = np.array([*tiktoken_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.token_file_round_trip(spark, sample_dir)) == expected
