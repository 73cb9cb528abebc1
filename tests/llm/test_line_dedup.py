"""Test the cuckoo filter, and check the line index against a pure-Python line count."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from funnelworks.llm import line_dedup
from funnelworks.llm.cuckoo import CuckooFilter
from funnelworks.llm.line_dedup import LineIndex, LineSettings, dedup_lines
from tests.llm.corpora import (
    make_edge_case_rows,
    counted,
    documents,
    lower_ascii,
    generate_text,
)

FEW_SHARDS = LineSettings(shards=3, lanes=2)


def expected_texts(indexed_rows, input_rows):
    def normalize(line):
        return lower_ascii(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    expected = Counter()
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in input_rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        expected[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


def make_boilerplate_pages(doc_ids):
    shared_lines = [generate_text(seed, 12) for seed in range(40)]
    return [
        (
            doc_id,
            "\n".join(
                [
                    *random.Random(doc_id).choices(shared_lines, k=4),
                    generate_text(-doc_id, 12),
                ]
            ),
        )
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_lookup_and_delete():
    keys = [random.Random(seed).randbytes(16) for seed in range(30_000)]
    cuckoo = CuckooFilter(CuckooFilter.of(keys[:10_000]).to_bytes())
    assert cuckoo.contains(keys[:10_000]).all()
    assert cuckoo.contains(keys[10_000:]).mean() < 0.001
    cuckoo.delete(keys[:5000])
    assert cuckoo.contains(keys[5000:10_000]).all()
    cuckoo.delete(keys[5000:10_000])
    assert not any(cuckoo.to_bytes())
    with pytest.raises(KeyError):
        cuckoo.delete(keys[:1])
    assert not cuckoo.insert(keys)


def test_bulk_insert_reaches_90_percent_load_and_duplicates_use_separate_slots():
    keys = [random.Random(seed).randbytes(16) for seed in range(3700)]
    cuckoo = CuckooFilter(bytes(2 * 4096))
    assert cuckoo.insert(keys + keys[:1] * 2) and len(cuckoo) == 3702
    cuckoo.delete(keys[:1] * 2)
    assert cuckoo.contains(keys).all() and len(cuckoo) == 3700
    cuckoo.delete(keys)
    assert len(cuckoo) == 0


@pytest.mark.parametrize(
    ("keys", "shards"),
    [(0, 3), (30, 3), (31, 6), (60, 6), (61, 12), (10**6, 3 * 2**16)],
)
def test_shard_count_doubles_until_keys_fit(keys, shards):
    assert LineSettings(shards=3, keys_per_shard=10).grown_for(keys).shards == shards


def test_thresholds_normalization_and_edge_case_rows(spark):
    min_length_line = "é" * 39 + "x"
    short_line = "é" * 39
    rare_line = generate_text("rare", 20)
    rows = [
        (n, f" {min_length_line}\r\n{short_line}\nown {n}\n\t{min_length_line[:-1]}X\n")
        for n in (1, 2, 3, 4, None)
    ]
    rows += [
        (5, rare_line),
        (5, rare_line),
        (6, rare_line),
        (7, rare_line),
        (8, f"{rare_line}\n{rare_line}"),
        (0, min_length_line),
        *make_edge_case_rows(),
    ]
    result = counted(dedup_lines(documents(spark, rows)))
    assert result == expected_texts(rows, rows)
    assert {doc_id: n_dropped for doc_id, _, _, n_dropped in result if n_dropped} == {
        0: 1,
        1: 2,
        2: 2,
        3: 2,
        None: 2,
    }


def test_incremental_insert_and_delete_match_full_rebuild(
    spark, many_partitions, tmp_path
):
    first_batch = make_boilerplate_pages(range(1, 25))
    second_batch = make_boilerplate_pages(range(20, 70))
    all_docs = documents(spark, first_batch + second_batch)
    initial_index = LineIndex.empty(spark, FEW_SHARDS).insert(
        documents(spark, first_batch)
    )
    initial_index.insert(documents(spark, second_batch)).save(str(tmp_path))
    full_index = LineIndex.load(spark, str(tmp_path))
    assert counted(full_index.remove_repeated_lines(all_docs)) == expected_texts(
        first_batch + second_batch, first_batch + second_batch
    )

    reverted_index = full_index.delete(spark.range(25, 99).toDF("doc_id"))
    assert counted(reverted_index.counts) == counted(initial_index.counts)
    assert counted(reverted_index.remove_repeated_lines(all_docs)) == expected_texts(
        first_batch, first_batch + second_batch
    )
    empty_index = reverted_index.delete(all_docs)
    assert empty_index.counts.isEmpty() and empty_index.filters.isEmpty()


def make_duplicate_docs(first_id, line_seeds):
    return [
        (first_id + offset, "\n".join(generate_text(seed, 20) for seed in line_seeds))
        for offset in range(5)
    ]


def test_index_reshards_on_growth_and_small_updates_write_only_deltas(
    spark, monkeypatch
):
    small_batch = make_duplicate_docs(0, range(40))
    large_batch = make_duplicate_docs(10, range(40, 700))
    single_line_batch = make_duplicate_docs(20, [700])
    small_index = LineIndex.empty(
        spark, LineSettings(lanes=2, keys_per_shard=50)
    ).insert(documents(spark, small_batch))
    large_index = small_index.insert(documents(spark, large_batch))
    assert (small_index.filters.count(), large_index.filters.count()) == (1, 16)

    rows_written = Counter()
    original_store = line_dedup.store

    def store_and_count(df, purpose):
        stored_df = original_store(df, purpose)
        rows_written[purpose] += stored_df.count()
        return stored_df

    monkeypatch.setattr(line_dedup, "store", store_and_count)
    updated_index = large_index.insert(documents(spark, single_line_batch))
    assert rows_written == {"line-references": 5, "line-counts": 1, "line-filters": 1}
    rows = small_batch + large_batch + single_line_batch
    assert counted(
        updated_index.remove_repeated_lines(documents(spark, rows))
    ) == expected_texts(rows, rows)
    rows_written.clear()
    reverted_index = updated_index.delete(documents(spark, single_line_batch[-1:]))
    assert rows_written == {
        "removed-documents": 1,
        "removed-references": 1,
        "line-counts": 1,
        "line-filters": 1,
    }
    assert counted(
        reverted_index.remove_repeated_lines(documents(spark, rows))
    ) == expected_texts(rows[:-1], rows)


def test_full_filter_is_rebuilt_and_layers_are_compacted(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_LAYERS", 3)
    first_batch = make_duplicate_docs(0, range(2))
    second_batch = make_duplicate_docs(10, range(2, 90))
    index = (
        LineIndex.empty(spark)
        .insert(documents(spark, first_batch))
        .insert(documents(spark, second_batch))
    )
    index = index.delete(documents(spark, first_batch[-1:])).insert(
        documents(spark, first_batch[-1:])
    )
    assert (
        index.layers == 0 and len(CuckooFilter(index.filters.first()["filter"])) == 90
    )
    rows = first_batch + second_batch
    assert counted(
        index.remove_repeated_lines(documents(spark, rows))
    ) == expected_texts(rows, rows)


def test_only_the_hot_shard_filter_is_replicated(spark):
    rows = make_duplicate_docs(0, range(100)) + [
        (doc_id, generate_text("footer", 20)) for doc_id in range(10, 1510)
    ]
    index = LineIndex.empty(spark, LineSettings(shards=8)).insert(
        documents(spark, rows)
    )
    *cold_replica_counts, hot_replica_count = sorted(
        row.lanes for row in index.lanes(tasks=16).collect()
    )
    assert cold_replica_counts == [1] * 7 and hot_replica_count >= 12


def test_filter_false_positives_do_not_drop_lines(spark):
    docs = documents(spark, make_boilerplate_pages(range(1, 5)))
    match_all_index = LineIndex.empty(
        spark, replace(FEW_SHARDS, min_documents=1)
    ).insert(docs)
    assert counted(
        replace(match_all_index, settings=FEW_SHARDS).remove_repeated_lines(docs),
        "n_dropped",
    ) == {(0,): 4}


def test_empty_table_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
