"""Filter URLs with allow/block rules, falling back to the likelihood ratio of two character language models."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    exp,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from funnelworks.llm.arrays import (
    lengths_to_offsets,
    search_sorted,
    segment_sums,
    iter_row_chunks,
    mix64,
    spans,
    iter_text_chunks,
)
from funnelworks.llm.corpus import lower_ascii, store, text_or_empty
from funnelworks.llm.words import hash_windows

MAX_ORDER = 5
MAX_TRAINING_ROWS = 100_000
# Backoff count per distinct successor of a context. With Witten-Bell's standard 1, the models overfit to random ids.
ESCAPE_COUNT = 8

_CHUNK_BYTES = 1 << 17
# Sentinels outside the Unicode range for left padding and the end of a URL.
_START, _END = 0x110000, 0x110001
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the lowercased host and the path after the first ``://``. Both are empty if there is no ``://``."""
    host, path = (
        regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host), path


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a struct of ``name`` and ``verdict``, or null. Block rules win ties."""
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _hash_contexts_and_ngrams(
    urls: pa.Array, max_order: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Hash each character's context and n-gram (context plus character) for orders 0 through ``max_order``.

    The end-of-URL sentinel counts as a character. The returned offsets delimit each URL's characters.
    """
    texts = urls.to_pylist()
    lengths = np.array([len(text) for text in texts], np.int64)
    starts = lengths_to_offsets(lengths + max_order + 1)[:-1] + max_order
    symbols = np.full((lengths + max_order + 1).sum(), _START, np.uint64)
    symbols[spans(starts, lengths)] = np.frombuffer(
        "".join(texts).encode("utf-32-le"), "<u4"
    )
    symbols[starts + lengths] = _END
    indices = spans(starts, lengths + 1)
    hashes = [
        hash_windows(mix64(symbols), width).view(np.int64)
        for width in range(max_order + 2)
    ]
    features = [
        (hashes[order][indices - order], hashes[order + 1][indices - order])
        for order in range(max_order + 1)
    ]
    return features, lengths_to_offsets(lengths + 1)


def _count_ngrams(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_row_chunks(batches, _CHUNK_BYTES):
        labels = chunk["blocked"].to_numpy(zero_copy_only=False)
        for blocked in np.unique(labels):
            for contexts, ngrams in _hash_contexts_and_ngrams(
                chunk["text"].filter(labels == blocked), max_order
            )[0]:
                ngrams, indices, counts = np.unique(
                    ngrams, return_index=True, return_counts=True
                )
                label = np.full(len(ngrams), blocked)
                yield pa.record_batch(
                    {
                        "blocked": label,
                        "context": contexts[indices],
                        "gram": ngrams,
                        "count": counts,
                    }
                )


class MarkovModel:
    """A variable-order character model with Witten-Bell smoothing.

    Each observed context is interpolated with the next lower order, using a backoff weight that grows with its number
    of distinct successors. The effective order therefore adapts to the data: high for common hosts, low inside ids.
    """

    def __init__(self, ngrams: pa.Table) -> None:
        ngrams = ngrams.sort_by("gram")
        self._grams = ngrams["gram"].to_numpy()
        self._counts = ngrams["count"].to_numpy()
        contexts = ngrams["context"].to_numpy()
        self._contexts, context_idx, num_successors = np.unique(
            contexts, return_inverse=True, return_counts=True
        )
        self._reserved = ESCAPE_COUNT * num_successors
        self._totals = np.bincount(context_idx, self._counts) + self._reserved

    def log_probabilities(
        self, features: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        probs = 1 / _END
        for contexts, ngrams in features:
            ctx_idx, ctx_found = search_sorted(self._contexts, contexts)
            ngram_idx, ngram_found = search_sorted(self._grams, ngrams)
            smoothed = (
                self._counts[ngram_idx] * ngram_found + self._reserved[ctx_idx] * probs
            ) / self._totals[ctx_idx]
            probs = np.where(ctx_found, smoothed, probs)
        return np.log(probs)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_platt_scaling(
    ratios: np.ndarray, blocked: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map ratios to log-odds (Platt, 1999). Returns 1 and 0 for empty input."""
    targets = np.where(
        blocked, 1 - 1 / (counts[blocked].sum() + 2), 1 / (counts[~blocked].sum() + 2)
    )
    inputs = np.column_stack([ratios, np.ones(len(ratios))])
    prior = np.array([1.0, 0.0])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (counts * (probs - targets)) + 0.01 * (
            coefficients - prior
        )
        hessian = (inputs.T * counts * probs * (1 - probs)) @ inputs + 0.01 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])


@dataclass(frozen=True)
class UrlClassifier:
    """Scores a URL by comparing its likelihood under models of rejected and accepted URLs."""

    accepted: MarkovModel
    rejected: MarkovModel
    max_order: int
    slope: float = 1.0
    intercept: float = 0.0

    def ratio(self, url: Column | str) -> Column:
        """Return the per-character log-likelihood ratio of the rejected model to the accepted model."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for urls in iter_text_chunks(batches, _CHUNK_BYTES):
                features, offsets = _hash_contexts_and_ngrams(urls, self.max_order)
                log_ratios = self.rejected.log_probabilities(
                    features
                ) - self.accepted.log_probabilities(features)
                yield pa.array(segment_sums(log_ratios, offsets) / np.diff(offsets))

        return arrow_udf(score_batches, "double")(make_valid_utf8(text_or_empty(url)))

    def block_probability(self, url: Column | str) -> Column:
        return 1 / (1 + exp(-(self.ratio(url) * self.slope + self.intercept)))


def _sample_training_rows(
    examples: DataFrame, max_rows: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return up to ``max_rows`` distinct (``text``, ``blocked``) rows and the sampling rate of each class."""
    labelled_df = examples.where("url IS NOT NULL AND blocked IS NOT NULL")
    labelled_df = store(
        labelled_df.select(make_valid_utf8("url").alias("text"), "blocked").distinct(),
        "labelled-urls",
    )
    counts = {False: 0, True: 0} | dict(
        labelled_df.groupBy("blocked").count().collect()
    )
    rates = {
        label: min(
            max(max_rows / 2, max_rows - counts[not label]) / max(counts[label], 1), 1
        )
        for label in counts
    }
    rate = when(col("blocked"), rates[True]).otherwise(rates[False])
    sample_df = labelled_df.where(xxhash64("text") / 2.0**64 + 0.5 <= rate)
    return (
        store(
            sample_df.orderBy(xxhash64("text", "blocked")).limit(max_rows), "url-sample"
        ),
        rates,
    )


def fit_url_classifier(
    examples: DataFrame, max_order: int = MAX_ORDER, max_rows: int = MAX_TRAINING_ROWS
) -> UrlClassifier | None:
    """Train on the distinct rows of ``url`` and boolean ``blocked``. Returns None unless both classes are present.

    Samples at most ``max_rows`` rows by hash; the minority class gets half of that limit, or all of its rows if it
    has fewer. 80% of the sample is used to count every n-gram of each full URL, and the rest is held out to
    calibrate the ratio. The models are serialized with the tasks and take about 40 bytes per distinct n-gram.
    """
    sample_df, rates = _sample_training_rows(examples, max_rows)
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    ngrams = (
        sample_df.where(~is_holdout)
        .mapInArrow(
            partial(_count_ngrams, max_order),
            "blocked boolean, context long, gram long, count long",
        )
        .groupBy("blocked", "context", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    labels = ngrams["blocked"].to_numpy()
    if labels.all() or not labels.any():
        return None
    uncalibrated = UrlClassifier(
        MarkovModel(ngrams.filter(~labels)),
        MarkovModel(ngrams.filter(labels)),
        max_order,
    )

    # Ratios are per-character means with a bounded range, which also bounds the size of the collected histogram.
    ratios_df = sample_df.where(is_holdout).select(
        F.round(uncalibrated.ratio("text"), 2).alias("ratio"), "blocked"
    )
    histogram = (
        ratios_df.groupBy("ratio", "blocked")
        .count()
        .toArrow()
        .sort_by("blocked")
        .sort_by("ratio")
    )
    ratios, blocked, counts = (column.to_numpy() for column in histogram.columns)
    slope, intercept = _fit_platt_scaling(
        ratios, blocked, counts / np.where(blocked, rates[True], rates[False])
    )
    return replace(uncalibrated, slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    threshold: float = 0.5,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    The longest matching rule determines the verdict. Up to ``max_rows`` rule-matched URLs train a classifier, which
    blocks unmatched URLs whose probability exceeds ``threshold``. A null URL is treated as an empty string. If the
    rules do not yield examples of both verdicts, the probability is null and unmatched URLs are allowed. Long URLs
    are not truncated and use about 200 bytes of memory per character.
    """
    host, path = split_url("url")
    parsed_df = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    labelled_df = parsed_df.withColumn(
        "rule", match_longest_rule(col("host"), col("path"), rules)
    )
    classifier = fit_url_classifier(
        labelled_df.selectExpr("url", "rule.verdict = 'block' AS blocked"),
        max_rows=max_rows,
    )
    probability = (
        lit(None).cast("double")
        if classifier is None
        else classifier.block_probability("url")
    )
    predicted_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return labelled_df.withColumn("block_probability", probability).withColumns(
        {
            "rule": col("rule.name"),
            "verdict": coalesce("rule.verdict", predicted_verdict),
        }
    )
