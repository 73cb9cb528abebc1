"""Test the Merkle manifest against in-memory reference trees."""

import hashlib
from collections import Counter
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from funnelworks.llm.label_queue import LabelQueue, repartition_and_sort
from funnelworks.llm.merkle_manifest import (
    Manifest,
    build_manifest,
    compute_root_from_proof,
)
from tests.llm.corpora import make_edge_case_rows, counted, documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    doc_id, text, source, lang, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        ]
    )


def reference_tree(nodes, fan_out):
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [() for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, pos in enumerate(positions):
            siblings, slot = groups[pos // fan_out], pos % fan_out
            proofs[leaf_index] += (
                ("".join(siblings[:slot]), "".join(siblings[slot + 1 :])),
            )
        nodes, positions = [digest(*siblings) for siblings in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def reference_proofs(rows, fan_out):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            compute_leaf_hash(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(
            sorted(rows, key=sort_key), key=lambda row: row[2]
        )
    ]
    trees = [
        reference_tree([compute_leaf_hash(row) for row in source_rows], fan_out)
        for source_rows in source_groups
    ]
    root, suffixes = reference_tree([subroot for subroot, _ in trees], fan_out)
    return Counter(
        (row[0], row[2], compute_leaf_hash(row), subroot, root, proof + suffix)
        for source_rows, (subroot, proofs), suffix in zip(
            source_groups, trees, suffixes
        )
        for row, proof in zip(source_rows, proofs)
    )


def make_corpus(spark, rows):
    docs = documents(spark, rows, ", source string, lang string, n_chars long")
    return docs.withColumns(
        {
            name: lit(0)
            for name in ("leaf", "digest", "step", "tree", "index", "rank", "root")
        }
    )


def make_rows(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 7919 % 1009 - 500, f"Text {n}", source, ["en", None][n % 2], n)
        for n, source in enumerate(sources)
    ]


def collect_proofs(manifest):
    return Counter(
        (*row[:5], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    )


# The last two sources would sort in the opposite order in UTF-16.
MIXED_SOURCE_ROWS = make_rows(
    {
        "hot": 257,
        "full": 16,
        "over": 17,
        "lone": 1,
        None: 3,
        "": 2,
        "-": 1,
        "～": 1,
        "🎬": 2,
    }
)
EDGE_CASE_ROWS = [
    (doc_id, text, "odd", "", None)
    for doc_id, text in [*make_edge_case_rows(), (1, "long " * 500_000)]
]


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(make_corpus(spark, MIXED_SOURCE_ROWS + EDGE_CASE_ROWS))


def test_proofs_match_reference_and_verify_against_root(manifest):
    assert collect_proofs(manifest) == reference_proofs(
        MIXED_SOURCE_ROWS + EDGE_CASE_ROWS, 16
    )
    assert counted(manifest.proofs().select(compute_root_from_proof("leaf"))) == {
        (manifest.root,): len(MIXED_SOURCE_ROWS + EDGE_CASE_ROWS)
    }


@pytest.mark.parametrize(
    ("sizes", "fan_out"),
    [
        ({"a": 1}, 16),
        ({None: 3}, 3),
        ({"a": 1, "b": 1}, 16),
        ({"a": 1, "b": 3, "c": 2}, 2),
    ],
    ids=["one leaf", "one source", "only lone leaves", "two levels in each tree"],
)
def test_proofs_match_reference_across_tree_shapes(spark, sizes, fan_out):
    rows = make_rows(sizes)
    assert collect_proofs(
        build_manifest(make_corpus(spark, rows), fan_out=fan_out)
    ) == reference_proofs(rows, fan_out)


def test_saved_manifest_detects_altered_missing_and_added_rows(
    spark, manifest, tmp_path
):
    manifest.save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    # Simulate tampering: change a text, a source, a null to an empty string, and one of two rows sharing an ID.
    duplicate_id_row, null_id_row = (
        next(row for row in EDGE_CASE_ROWS if row[0] == doc_id)
        for doc_id in (9011, None)
    )
    altered = {
        row: (row[0], "other", *row[2:])
        for row in (MIXED_SOURCE_ROWS[0], duplicate_id_row, null_id_row)
    }
    altered |= {
        MIXED_SOURCE_ROWS[1]: (
            *MIXED_SOURCE_ROWS[1][:2],
            "lone",
            *MIXED_SOURCE_ROWS[1][3:],
        ),
        EDGE_CASE_ROWS[0]: (EDGE_CASE_ROWS[0][0], "", *EDGE_CASE_ROWS[0][2:]),
    }
    missing = MIXED_SOURCE_ROWS[2]
    added = (5000, "new", "hot", "en", 3)
    tampered_df = make_corpus(
        spark,
        [
            altered.get(row, row)
            for row in MIXED_SOURCE_ROWS + EDGE_CASE_ROWS
            if row != missing
        ]
        + [added],
    )

    audit = loaded.audit(tampered_df).collect()
    failed = {row.leaf: row for row in audit if not row.verified}
    assert len(audit) == len(MIXED_SOURCE_ROWS + EDGE_CASE_ROWS)
    assert failed.keys() == {compute_leaf_hash(row) for row in (*altered, missing)}
    assert failed[compute_leaf_hash(missing)].folded_root is None
    for original, changed in altered.items():
        node_hash = compute_leaf_hash(changed)
        for left_siblings, right_siblings in failed[compute_leaf_hash(original)].proof:
            node_hash = digest(left_siblings, node_hash, right_siblings)
        assert failed[compute_leaf_hash(original)].folded_root == node_hash
    assert counted(loaded.unlisted(tampered_df), "leaf") == Counter(
        (compute_leaf_hash(row),) for row in (*altered.values(), added)
    )


def test_each_source_is_listed_with_its_size_and_subroot(manifest):
    sizes = Counter(
        (source, subroot)
        for _, source, _, subroot, *_ in reference_proofs(
            MIXED_SOURCE_ROWS + EDGE_CASE_ROWS, 16
        ).elements()
    )
    assert counted(manifest.sources()) == Counter(
        (source, size, subroot) for (source, subroot), size in sizes.items()
    )


def test_manifest_diff_reports_changes_between_releases(spark, manifest):
    edited, moved, removed, duplicated, *unchanged = MIXED_SOURCE_ROWS
    release_rows = [
        (edited[0], None, *edited[2:]),
        (*moved[:2], "lone", *moved[3:]),
        duplicated,
        duplicated,
        *unchanged,
        *EDGE_CASE_ROWS,
    ]
    release_rows += [(5000, "new", None, "en", 3), (None, "new", "", "", 3)]
    new_manifest = build_manifest(make_corpus(spark, release_rows), fan_out=512)
    assert set(new_manifest.changes_since(manifest).collect()) == {
        (edited[0], "altered", 1, 1),
        (moved[0], "altered", 1, 1),
        (removed[0], "removed", 0, 1),
        (duplicated[0], "altered", 1, 0),
        (5000, "added", 1, 0),
        (None, "altered", 1, 0),
    }
    assert manifest.changes_since(manifest).isEmpty()
    with pytest.raises(ValueError, match="different fields"):
        replace(new_manifest, fields=("text",)).changes_since(manifest)


def test_empty_table_has_no_root(spark, tmp_path):
    build_manifest(make_corpus(spark, [])).save(str(tmp_path))
    empty_manifest = Manifest.load(spark, str(tmp_path))
    assert empty_manifest.root is None
    assert empty_manifest.audit(make_corpus(spark, MIXED_SOURCE_ROWS)).isEmpty()


@pytest.mark.parametrize(
    ("reverse", "expected"),
    [(False, [(1, 1), (2, 1), (3, 2)]), (True, [(3, 2), (2, 1), (1, 1)])],
)
def test_queue_yields_sorted_steps_regardless_of_push_order(spark, reverse, expected):
    def make_messages(*steps):
        return spark.sql(
            f"SELECT explode(array({', '.join(map(str, steps))})) AS step, 0 AS tree, 0 AS index"
        )

    queue, dequeued = LabelQueue(10, reverse), []
    queue.push(make_messages(3, 1, 3))
    for step, messages in queue:
        if not dequeued:
            queue.push(make_messages(2))
        dequeued.append((step, messages.count().first()["count"]))
    assert dequeued == expected


def test_large_source_is_sorted_across_many_partitions(spark):
    single_source_df = spark.range(40_000).selectExpr("'hot' AS source", "id AS doc_id")
    partition_sizes = counted(
        repartition_and_sort(single_source_df, ["source", "doc_id"], 400).select(
            spark_partition_id()
        )
    )
    assert len(partition_sizes) >= 100 and max(partition_sizes.values()) < 800
