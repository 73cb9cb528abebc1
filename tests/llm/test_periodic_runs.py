"""Test periodic runs and longest common extensions against a brute-force word comparison."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from funnelworks.llm.common_extensions import (
    DIFFERENCE_COVER,
    MODULUS,
    CommonExtensionIndex,
)
from funnelworks.llm.periodic_runs import collapse_runs, most_repeated_run
from tests.llm.corpora import make_edge_case_rows, documents, generate_text


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_words, min_repeats):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[:-period] == word_ids[period:], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, min_repeats * period)
        for start, length in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            span = words[start : start + length]
            if not any(
                span[shorter_period:] == span[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((start, length, period))
    return tuple(sorted(runs, key=lambda run: (run[0], run[2])))


def reference_report(doc_id, text, *limits):
    words = tokenize(text)
    runs = reference_runs(words, *limits)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    most_repeated = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    return (
        doc_id,
        len(words),
        runs,
        most_repeated,
        tuple(word for pos, word in enumerate(words) if pos not in dropped_positions),
    )


def report(spark, rows, *limits):
    results = (
        collapse_runs(documents(spark, rows), *limits)
        .withColumn("best", most_repeated_run())
        .collect()
    )
    return Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.runs)),
            row.best and tuple(row.best),
            tuple(tokenize(row.text)),
        )
        for row in results
    )


def make_periodic_texts():
    """Build synthetic texts with runs that are nested, overlapping, at either end, or just above or below the limits."""
    rng = random.Random(3)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        " ".join(fibonacci[-1]),
        "x " * 23,
        "x " * 24,
        "x " * 24,
        "x " * 700,
        "x X " * 12,
    ]
    texts += [("a " * 30 + "b ") * 4, "a b " * 20 + "b a " * 20, "p " * 24 + "q " * 24]
    for period in (7, 8, 9, 30, 31, 32, 62, 200):
        pattern = [f"w{number}" for number in range(period)]
        texts += [
            " ".join((pattern * 4)[:length])
            for length in (3 * period - 1, 3 * period, 3 * period + 5)
        ]
    for _ in range(150):
        segments = [
            rng.choices("abc", k=rng.randint(1, 40)) * rng.randint(1, 9)
            for _ in range(rng.randint(1, 4))
        ]
        texts.append(
            "".join(
                word + rng.choice([" ", "\n", "\t \r"])
                for segment in segments
                for word in segment
            )
        )
    return list(enumerate(texts))


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(MODULUS))


@pytest.mark.parametrize(
    ("size", "period"),
    [(0, 1), (1, 1), (30, 1), (31, 2), (62, 31), (500, 1), (700, 45)],
)
def test_common_extension_lengths_match_brute_force(size, period):
    rng = np.random.default_rng(size)
    symbols = np.resize(rng.integers(0, 3, period) * 256, size)
    symbols[rng.integers(0, max(size, 1), size // 250)] = 7
    expected_lengths = np.zeros((size + 1, size + 1), int)
    for pos in reversed(range(size)):
        expected_lengths[pos, :-1] = (symbols == symbols[pos]) * (
            1 + expected_lengths[pos + 1, 1:]
        )
    first, second = np.nonzero(~np.eye(size + 1, dtype=bool))
    assert np.array_equal(
        CommonExtensionIndex(symbols).lengths(first, second),
        expected_lengths[first, second],
    )


@pytest.mark.parametrize("limits", [(24, 3), (2, 2), (50, 5)])
def test_runs_match_brute_force(spark, limits):
    rows = make_periodic_texts() + make_edge_case_rows()
    assert report(spark, rows, *limits) == Counter(
        reference_report(*row, *limits) for row in rows
    )


def test_collapse_preserves_bytes_outside_runs(spark):
    rows = [
        (1, " Title\n\nbuy  now" + "\tbuy now" * 15 + "\nÉnd \n"),
        (2, " no\t\tloop\n"),
        (3, None),
        (4, " "),
    ]
    texts = dict(
        collapse_runs(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert texts == {1: " Title\n\nbuy  now\nÉnd \n", 2: " no\t\tloop\n", 3: "", 4: " "}


def test_large_documents_are_searched_without_truncation(spark):
    pattern = generate_text("lap", 70_000)
    rows = [
        (1, "na " * 600_000 + "end"),
        (2, f"start {pattern} {pattern} {pattern} end"),
    ]
    results = {
        row.doc_id: row for row in collapse_runs(documents(spark, rows)).collect()
    }
    assert (results[1].runs, results[1].text) == ([(0, 600_000, 1)], "na end")
    assert (results[2].runs, results[2].text) == (
        [(1, 210_000, 70_000)],
        f"start {pattern} end",
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, ""), (None, "")]])
def test_empty_or_null_input_has_no_runs(spark, rows):
    assert report(spark, rows) == Counter(
        (doc_id, 0, (), None, ()) for doc_id, _ in rows
    )


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError, match="twice"):
        collapse_runs(documents(spark, []), min_repeats=1)
