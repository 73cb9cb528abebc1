"""Test block-based exact deduplication against a reference that groups by the full text."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from funnelworks.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    assign_symbol_ids,
)
from tests.llm.corpora import make_edge_case_rows, counted, documents, lower_ascii


def expected_groups(rows):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            expected[
                doc_id,
                ids[0],
                len(ids),
                rank == 0,
                hashlib.sha256(text.encode()).hexdigest(),
            ] += 1
    return expected


def test_edge_case_rows_and_long_texts_that_differ_only_at_the_end(spark):
    long_text = "Lorem ipsum " * 3000
    rows = [
        *make_edge_case_rows(),
        (1, long_text),
        (2, long_text.upper()),
        (3, long_text[:-1] + "!"),
        (4, "É"),
        (5, "é"),
    ]
    assert counted(
        find_exact_duplicates(documents(spark, rows)).drop("doc")
    ) == expected_groups(rows)


def test_small_blocks_with_skew_across_batch_and_partition_boundaries(
    spark, many_partitions, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["ab", "AB", "ba", "a"], [6, 6, 1, 1], k=rng.randrange(8)))
        for _ in range(600)
    ]
    rows = list(enumerate(texts + ["ab" * 7] * 300))
    assert counted(
        find_exact_duplicates(documents(spark, rows), block_bytes=2).drop("doc")
    ) == expected_groups(rows)


@pytest.mark.parametrize("hash_values", [1, 3])
def test_symbol_ids_stay_unique_when_hashes_collide(
    spark, many_partitions, monkeypatch, hash_values
):
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda column: pmod(F.hash(column), lit(hash_values)).cast("long"),
    )
    symbols = spark.range(900).selectExpr(
        "id AS doc", "0L AS position", "CAST(string(id % 11) AS binary) AS symbol"
    )
    assignments = {
        (row.doc % 11, row.name) for row in assign_symbol_ids(symbols).collect()
    }
    assert len(assignments) == len({symbol_id for _, symbol_id in assignments}) == 11


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(
        spark,
        [(1, "a"), (2, "A"), (2, "A"), (None, "b"), (None, "b"), (3, None), (4, "")],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert counted(deduped_df, "doc_id", "text") == {
        (2, "A"): 1,
        (None, "b"): 1,
        (4, ""): 1,
    }
    assert counted(deduped_df, "doc", "copy") == {("own doc", "own copy"): 3}


def test_empty_table_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
