"""Test the license scan against a brute-force comparison of every block with every template."""

import random
import re
import textwrap
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from funnelworks.llm import queries
from funnelworks.llm.license_notices import PHRASES, TEMPLATES, Notice
from funnelworks.llm.license_scan import LicenseScanner, drop_licensed
from tests.inputs import read_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    counted,
    documents,
    apply_random_edits,
    lower_ascii,
    generate_text,
)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def split_blocks(text):
    blocks = [[]]
    for line in map(words_of, (text or "").split("\n")):
        if line:
            blocks[-1] += line
        else:
            blocks.append([])
    return blocks


def reference_matches(text, templates=TEMPLATES, threshold="0.8"):
    template_bigrams = [
        set(pairwise(words_of(template.text))) for template in templates
    ]
    start = 0
    for block in split_blocks(text):
        block_bigrams = set(pairwise(block))
        for template_id, template in enumerate(templates):
            containment = Fraction(
                len(template_bigrams[template_id] & block_bigrams),
                len(template_bigrams[template_id]),
            )
            if containment >= Fraction(threshold):
                yield start, len(block), template_id, template.label, float(containment)
        start += len(block)


def reference_report(doc_id, text):
    words = words_of(text)
    matches = list(reference_matches(text))
    phrases = [(phrase.label, words_of(phrase.text)) for phrase in PHRASES]
    positions = range(len(words))
    mentions = tuple(
        (pos, label)
        for pos in positions
        for label, phrase_words in phrases
        if words[pos : pos + len(phrase_words)] == phrase_words
    )
    labels = tuple(
        sorted({label for _, label in mentions} | {match[3] for match in matches})
    )
    return (
        doc_id,
        len(words),
        mentions,
        labels,
        1.0 if mentions else max((match[4] for match in matches), default=0.0),
    )


def make_license_rows():
    """Build synthetic documents with notices that are intact, edited, wrapped in comments or split across blocks."""
    rng = random.Random(5)
    texts = [
        "cc",
        "by",
        "all rights\n\nRESERVED cc-by CC_BY",
        "cc bye général public license",
    ]
    for seed in range(300):
        notice = rng.choice(TEMPLATES).text
        notice = apply_random_edits(
            notice, seed, rng.randint(0, len(notice.split()) // 6)
        )
        wrapped = rng.choice(["\n", "\n # ", "\r\n * ", "\n *\n * "]).join(
            textwrap.wrap(notice, 70)
        )
        texts.append(
            rng.choice([" ", "\n", "\n\n"]).join(
                [generate_text(seed, 20), wrapped, "of the", generate_text(-seed, 9)]
            )
        )
    return [*enumerate(texts), (7, texts[7]), (7, "MIT License"), (None, "CC BY-NC-SA")]


MATCH_COLUMNS = ("doc_id", "start", "length", "template", "label", "containment")


def test_report_matches_brute_force(spark):
    rows = make_license_rows() + make_edge_case_rows()
    report = LicenseScanner(documents(spark, rows)).report().drop("doc").collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.mentions)), tuple(row.labels), row.score)
        for row in report
    )
    assert actual == Counter(reference_report(*row) for row in rows)
    assert any(0.8 <= row.score < 1 for row in report)


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_candidate_filters_keep_all_matches_among_densely_overlapping_sets(
    spark, threshold
):
    rng = random.Random(threshold)
    templates = [
        Notice(f"t{n}", " ".join(rng.choices("abcdef", k=rng.randint(3, 20))))
        for n in range(30)
    ]
    rows = [
        (n, " ".join(rng.choices([*"aabbcdefg", "\n"], k=rng.randint(0, 70))))
        for n in range(200)
    ]
    scanner = LicenseScanner(
        documents(spark, rows + rows[:9]), templates, (), float(threshold)
    )
    expected = Counter(
        (n, *match)
        for n, text in rows
        for match in reference_matches(text, templates, threshold)
    )
    assert expected and counted(scanner.matches(), *MATCH_COLUMNS) == expected


def test_prefix_length_and_positional_filters_prune_candidates(spark):
    templates = [
        Notice("long", "a b c d e f g h i j k"),
        Notice("short", "p q r"),
        Notice("other", "s t u v w x y z"),
    ]
    common_token_rows = [(n, "a b c d e f g h - w x") for n in range(10, 30)]
    rows = [
        (1, "a b c d e f g h i j k"),
        (2, "h i j k"),
        (3, "s t u v w - x y z - j k"),
        *common_token_rows,
    ]
    assert counted(
        LicenseScanner(documents(spark, rows), templates).candidates(),
        "doc.id",
        "template",
    ) == {
        (1, 0): 1,
        (3, 2): 1,
    }


def test_finds_notice_at_end_of_large_document(spark):
    text = (
        generate_text("long", 250_000)
        + "\n\nReleased under the MIT License.\nAll rights reserved."
    )
    scanner = LicenseScanner(documents(spark, [(1, text)]))
    assert counted(scanner.matches(), "start", "length", "label") == {
        (250_000, 8, "mit"): 1
    }
    assert scanner.report().first().mentions == [(250_005, "reserved")]


def test_dropping_by_label_keeps_all_other_rows_and_columns(spark):
    rows = [
        (1, "Licensed under CC BY-NC 4.0."),
        (1, "CC BY 4.0"),
        (None, "All rights reserved"),
        (2, None),
        (2, None),
    ]
    docs = documents(spark, rows)
    filtered_df = drop_licensed(docs, ["cc-by-nc", "reserved"])
    assert filtered_df.columns == docs.columns
    assert counted(filtered_df, "doc_id", "text") == {(1, "CC BY 4.0"): 1, (2, None): 2}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text_has_no_matches(spark, rows):
    scanner = LicenseScanner(documents(spark, rows))
    assert scanner.matches().isEmpty()
    assert counted(scanner.report(), "n_words", "score") == Counter(
        (0, 0.0) for _ in rows
    )


@pytest.mark.parametrize(
    "options",
    [
        {"templates": []},
        {"templates": [Notice("x", "one")]},
        {"phrases": [Notice("x", "?")]},
        {"threshold": 0},
    ],
)
def test_rejects_invalid_templates_phrases_and_threshold(spark, options):
    with pytest.raises(ValueError):
        LicenseScanner(documents(spark, []), **options)


def test_license_labels_query_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = Counter()
    for row in read_rows(sample_dir, "documents"):
        doc_id, n_words, mentions, labels, score = reference_report(
            row["doc_id"], row["text"]
        )
        starts = [start for start, _ in mentions] or [None]
        mention_labels = sorted({label for _, label in mentions})
        expected[
            doc_id,
            n_words,
            len(mentions),
            starts[0],
            starts[-1],
            ",".join(mention_labels),
            ",".join(labels),
            score,
        ] += 1
    assert counted(queries.license_labels(spark, sample_dir)) == expected
