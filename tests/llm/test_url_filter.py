"""Tests for URL rules (hand-written cases) and character n-gram models (Witten-Bell reference and held-out URLs)."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from funnelworks.llm.queries import URL_RULES
from funnelworks.llm.url_filter import (
    ESCAPE_COUNT,
    UrlRule,
    fit_url_classifier,
    classify_urls,
)
from tests.llm.corpora import counted, generate_text

# All URLs in this module are synthetic.
MATCHED_URLS = {
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://org/#/es/": ("org", "/", "org/", "allow"),
    "http://a.com/fr/?to=http://b.com/de/": ("a.com", "/fr/", "com/fr/", "allow"),
    "http://É.com/de/"
    + "é\n" * 50_000: ("É.com", "/de/" + "é\n" * 50_000, "com/de/", "block"),
}
UNMATCHED_URLS = {
    None: ("", ""),
    "": ("", ""),
    "example.org/es/": ("", ""),
    "http://example.org": ("example.org", ""),
    "http://example.org?/es/": ("example.org", ""),
    "http://example.org:80/es/": ("example.org:80", "/es/"),
    "http://borg/": ("borg", "/"),
}


def pages(spark, urls):
    df = spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )
    return df.withColumns(
        {
            name: lit(0)
            for name in ("host", "path", "rule", "verdict", "blocked", "text")
        }
    )


def make_labelled_urls(spark, seed, count):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_spam = rng.random() < 0.3
        name = (
            "-".join(rng.sample(["cheap", "pills", "casino", "win", "4u"], 2))
            if is_spam
            else generate_text(rng.random(), 1)
        )
        rows.append(
            (
                f"https://{name}.example/{rng.randrange(10**5)}",
                is_spam != (rng.random() < 0.05),
            )
        )
    return spark.createDataFrame(rows, "url string, blocked boolean")


def test_applies_longest_matching_rule_and_classifies_every_row(spark):
    classified_rows = classify_urls(
        pages(spark, [*MATCHED_URLS, *UNMATCHED_URLS] * 2), URL_RULES
    ).collect()
    assert len(classified_rows) == 2 * (len(MATCHED_URLS) + len(UNMATCHED_URLS))
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classified_rows
        if row.rule
    } == MATCHED_URLS
    assert {
        row.url: (row.host, row.path) for row in classified_rows if not row.rule
    } == UNMATCHED_URLS
    assert all(
        (row.verdict == "block") == (row.block_probability > 0.5)
        for row in classified_rows
        if not row.rule
    )


def test_allows_unmatched_urls_when_training_data_lacks_a_class(spark):
    rules = [UrlRule("allow", "a"), UrlRule("block", "a")]
    classified_df = classify_urls(pages(spark, ["http://a/", "http://b/"]), rules)
    assert counted(classified_df, "host", "verdict", "block_probability") == {
        ("a", "block", None): 1,
        ("b", "allow", None): 1,
    }
    assert classify_urls(pages(spark, []), []).collect() == []
    with pytest.raises(ValueError):
        UrlRule("deny", "a")


def test_classifier_is_accurate_and_calibrated_on_held_out_urls(spark):
    classifier = fit_url_classifier(make_labelled_urls(spark, 1, 3000), max_rows=1500)
    predictions = (
        make_labelled_urls(spark, 2, 1500)
        .withColumn("chance", classifier.block_probability("url"))
        .toPandas()
    )
    assert ((predictions.chance > 0.5) == predictions.blocked).mean() > 0.9
    for _, group in predictions.groupby(predictions.chance > 0.5):
        assert group.chance.mean() == pytest.approx(group.blocked.mean(), abs=0.06)


def log_likelihoods(training_urls, urls, order):
    def extract_ngrams(text):
        symbols = ["start"] * order + list(text) + ["end"]
        return [
            (symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))
        ]

    counts_by_context = defaultdict(Counter)
    totals = Counter()
    for context, symbol in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for start in range(order + 1):
            counts_by_context[tuple(context[start:])][symbol] += 1
    for url, (context, symbol) in (
        (url, ngram) for url in urls for ngram in extract_ngrams(url)
    ):
        prob = 1 / 0x110001
        for start in reversed(range(order + 1)):
            if counts := counts_by_context[tuple(context[start:])]:
                prob = (counts[symbol] + ESCAPE_COUNT * len(counts) * prob) / (
                    counts.total() + ESCAPE_COUNT * len(counts)
                )
        totals[url] += math.log(prob)
    return totals


@pytest.mark.parametrize(("count", "order"), [(60, 3), (20_000, 5)])
def test_log_likelihood_ratio_matches_witten_bell_reference(spark, count, order):
    labelled_df = make_labelled_urls(spark, 3, count).union(
        spark.sql("SELECT 'https://rare-host.example/' || id, true FROM range(8)")
    )
    training_rows = (
        labelled_df.distinct().where("pmod(xxhash64(url), 5) != 0").collect()
    )
    urls = [
        "",
        "https://cheap-win.example/1",
        "🎬 never seen",
        "https://rare-host.example/99",
        training_rows[0].url,
    ]
    allow_scores, block_scores = (
        log_likelihoods(
            [url for url, blocked in training_rows if blocked == label], urls, order
        )
        for label in (False, True)
    )
    ratios = dict(
        pages(spark, urls)
        .select("url", fit_url_classifier(labelled_df, order).ratio("url"))
        .collect()
    )
    assert ratios == pytest.approx(
        {url: (block_scores[url] - allow_scores[url]) / (len(url) + 1) for url in urls}
    )
