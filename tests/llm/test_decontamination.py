"""Test the prefix-filtered join against a brute-force sliding-window search."""

import random
import re
from collections import Counter, defaultdict

from funnelworks.llm import decontamination
from funnelworks.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    make_edge_case_rows,
    counted,
    documents,
    lower_ascii,
    generate_text,
)


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def expected_hits(rows, items, window_words=10):
    windows, expected = defaultdict(set), Counter()
    for item_id, text in items:
        size = min(len(words := tokenize(text)), window_words)
        for start in range(len(words) - size + 1):
            windows[words[start : start + size]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for size in {len(window) for window in windows} - {0}:
            for start in range(len(words) - size + 1):
                if ids := windows.get(words[start : start + size]):
                    hits = hits | set(range(start, start + size))
                    item_ids = item_ids | ids
        expected[
            doc_id,
            len(words),
            tuple(sorted(hits)),
            len(hits),
            tuple(sorted(item_ids - {None})),
            bool(hits),
        ] += 1
    return expected


def find_hits(spark, rows, items, **options):
    result = Counter()
    for row in find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    ).collect():
        hits = tuple(
            position for start, end in row.spans for position in range(start, end)
        )
        result[
            row.doc_id,
            row.n_words,
            hits,
            row.n_hit,
            tuple(row.item_ids),
            row.contaminated,
        ] += 1
    return result


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "own") for item in items], "item_id long, text string, window string"
    )


def test_matches_brute_force_on_injected_passages_near_misses_and_edge_cases(spark):
    item = generate_text("item", 30)
    words = item.split()
    items = [
        (1, item),
        (1, item),
        (2, " ".join(words[5:17])),
        (3, "one"),
        (4, None),
        (5, "?!"),
        (None, "Lowest ID"),
    ]
    rows = [
        (1, f"{generate_text(1, 20)} {item.upper()} {generate_text(2, 5)}"),
        (2, ",\n".join(words[:10])),
        (3, " ".join(words[:9])),
        (4, " ".join(words[9:18])),
        (5, " ".join([*words[:9], "gap", *words[9:18]])),
        (6, " ".join([*words[20:], generate_text(3, 20_000), *words[20:]])),
        *make_edge_case_rows(),
    ]
    result = find_hits(spark, rows, items)
    assert result == expected_hits(rows, items)
    assert {row[0]: row[3] for row in result if row[-1]} == {
        1: 30,
        2: 10,
        6: 20,
        9004: 1,
        9005: 1,
        -(2**63): 2,
    }


def test_matches_brute_force_with_small_vocabulary_and_saturated_prefilter(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_CELLS", 1)
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(120)]
    items = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(4, 10)))) for n in range(25)
    ]
    assert find_hits(
        spark, rows, items, window_words=6, shingle_words=5
    ) == expected_hits(rows, items, 6)


def test_probe_context_is_limited_to_candidate_windows(spark, monkeypatch):
    captured, store = {}, decontamination.store
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda df, name: captured.setdefault(name, store(df, name)),
    )
    passage = generate_text("item", 10)
    items = [(1, "needle"), (2, "two needles"), (3, passage)]
    rows = [
        (
            1,
            f"{generate_text(1, 30)} needle {generate_text(2, 30)} two needles {passage} {generate_text(3, 30)}",
        )
    ]
    assert find_hits(spark, rows, items) == expected_hits(rows, items)
    context_sizes_df = (
        captured["probes"].where("token IS NOT NULL").selectExpr("size(context)")
    )
    assert counted(context_sizes_df) == {(1,): 1, (2,): 1, (16,): 1}


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(
        spark,
        [
            (1, "a secret answer"),
            (1, "clean"),
            (None, "Secret, answer!"),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "secret answer")]))
    assert clean_df.dtypes == docs_df.dtypes
    assert counted(clean_df, "doc_id", "text") == {(1, "clean"): 1, (2, None): 2}


def test_empty_tables(spark):
    assert find_hits(spark, [], [(1, "a b")]) == {}
    assert find_hits(spark, [(1, "a b")], []) == {(1, 2, (), 0, (), False): 1}
