"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from funnelworks.llm.corpus import store
from funnelworks.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    make_edge_case_rows,
    counted,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)


def shingle_set(text, width=5):
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets, threshold):
    similarities = {
        (a, b): Fraction(len(a & b), len(a | b))
        for a, b in combinations(set(shingle_sets), 2)
        if a & b
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def expected_components(rows, threshold=0.75, width=5):
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    components = {shingles: {shingles} for shingles in shingle_sets}
    for a, b in find_similar_pairs(shingle_sets, threshold):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    expected = Counter()
    for (doc_id, _), shingles in zip(rows, shingle_sets):
        ids = (
            [
                other_id
                for (other_id, _), other_shingles in zip(rows, shingle_sets)
                if other_shingles in components[shingles]
            ]
            if shingles
            else [doc_id]
        )
        expected[doc_id, len(shingles), None if None in ids else min(ids)] += 1
    return expected


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_components_for_clusters_chains_threshold_boundary_and_edge_cases(spark):
    texts = [
        apply_random_edits(generate_text(cluster, 120), (cluster, variant), variant % 9)
        for cluster in range(4)
        for variant in range(20)
    ]
    texts += [
        make_numbered_words(1000 + 6 * step, 1060 + 6 * step) for step in range(12)
    ]
    texts += [
        f"{generate_text(n, n)} {generate_text('boilerplate', 80)}"
        for n in range(0, 60, 4)
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (500, make_numbered_words(0, 7)),
        (501, make_numbered_words(0, 8)),
        (502, make_numbered_words(1, 9)),
    ]
    rows += [
        (503, "a b c d"),
        (504, "A  b\nc d"),
        (505, "a b c d e"),
        (506, "x " * 50),
        (507, "x " * 5),
    ]
    rows += make_edge_case_rows()
    result = counted(
        JaccardJoin(documents(spark, rows)).components(),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert result == expected_components(rows)
    assert {
        (501, 4, 500),
        (502, 4, 502),
        (504, 1, 503),
        (505, 1, 505),
        (507, 1, 506),
        (9002, 0, 9002),
    } <= set(result)


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 1), (0.5, 2)])
def test_finds_all_similar_pairs_among_densely_overlapping_sets(
    spark, threshold, width
):
    rng = random.Random(width)
    rows = [
        (
            n,
            " ".join(
                rng.choices("abcdefghijklmn"[: 14 // width], k=rng.randrange(1, 12))
            ),
        )
        for n in range(250)
    ]
    first_ids = {shingle_set(text, width): doc_id for doc_id, text in reversed(rows)}
    join = JaccardJoin(documents(spark, rows), threshold, width, block_bytes=500)
    similar_pairs = find_similar_pairs(first_ids, threshold)
    assert len(similar_pairs) > 30
    expected_pairs = [
        (*sorted(map(first_ids.get, pair)), float(similarity))
        for pair, similarity in similar_pairs.items()
    ]
    assert counted(join.pairs()) == Counter(expected_pairs)
    assert counted(join.membership()) == {
        (doc_id, first_ids[shingle_set(text, width)]): 1 for doc_id, text in rows
    }
    components = counted(join.components(), "doc_id", "n_shingles", "component_id")
    assert components == expected_components(rows, threshold, width)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, pairs):
        pairs = store(pairs, "pairs")
        counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    return counts


def test_pairs_just_below_threshold_are_rarely_compared(spark, compared):
    rng, rows = random.Random(1), []
    for doc_id in range(2000):
        edited_positions = set(rng.sample(range(300), 8))
        rows.append(
            (
                doc_id,
                " ".join(
                    f"own{doc_id}" if pos in edited_positions else f"w{pos}"
                    for pos in range(300)
                ),
            )
        )
    template = shingle_set(make_numbered_words(0, 300))
    incidence = np.array(
        [
            [shingle in shingles for shingle in template]
            for shingles in (shingle_set(text) for _, text in rows)
        ],
        float,
    )
    overlaps = np.triu(incidence @ incidence.T, 1)
    expected_pairs = Counter(
        zip(*np.nonzero(100 * overlaps >= 75 * (2 * len(template) - overlaps)))
    )

    join = JaccardJoin(documents(spark, rows))
    assert counted(join.pairs(), "left_id", "right_id") == expected_pairs
    component_ids = dict(join.components().select("doc_id", "component_id").collect())
    assert all(
        component_ids[left] == component_ids[right] for left, right in expected_pairs
    )
    assert len(set(component_ids.values())) >= len(rows) - len(expected_pairs)
    assert sum(compared) < 0.001 * len(rows) ** 2 / 2


def test_empty_table_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_large_cluster_needs_about_one_comparison_per_document(spark, compared):
    rows = [
        (n, apply_random_edits(generate_text("original", 150), n, n % 3))
        for n in range(900)
    ]
    assert counted(
        JaccardJoin(documents(spark, rows)).components(), "component_id"
    ) == {(0,): 900}
    assert sum(compared) < 900


def test_keeps_one_row_per_component_with_all_columns(spark):
    text = generate_text(1, 80)
    docs = documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (4, None),
            (5, None),
            (6, "other"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert counted(deduped_df, "doc_id", "set") == {
        (doc_id, "own set"): 1 for doc_id in (2, 4, 5, 6)
    }


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        JaccardJoin(documents(spark, []), threshold=0)
