"""Language identification using error-correcting output codes.

Each language has a codeword (Dietterich and Bakiri, JAIR 1995), and each bit is predicted by a logistic classifier
over byte n-grams. A text is assigned the language whose codeword minimizes the loss, with each bit weighted by
its measured reliability for that language (Escalera, Pujol and Radeva, TPAMI 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from funnelworks.llm.arrays import (
    CHUNK_BYTES,
    segment_sums,
    get_bytes_and_offsets,
    iter_row_chunks,
    run_start_mask,
    iter_text_chunks,
)
from funnelworks.llm.corpus import store, text_or_empty

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 16_000
MAX_LANGUAGES = 1_000
MIN_MARGIN = 0.2

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_PIECE_BYTES = 2 * CHUNK_BYTES
_TEXTS_PER_TRIAL = 8
_ROWS_PER_LEARNER = 2_000
_EPOCHS = 3
_MIN_STEPS = 2_000
_LEARNING_RATE = 0.5


def _count_ngrams(
    padded: np.ndarray, offsets: np.ndarray, first: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start in the byte chunk at offset ``first``.

    Returns sorted keys, each packing a text index and a feature index, and their counts.
    """
    sizes = np.diff(offsets.clip(first, first + _PIECE_BYTES))
    row_keys = np.repeat(np.arange(len(sizes), dtype=np.uint32) << _FEATURE_BITS, sizes)
    chunk = padded[first : first + len(row_keys) + _MAX_NGRAM_LENGTH - 1].astype(
        np.uint32
    )
    ngrams, keys = chunk[: len(row_keys)], []
    for shift in range(1, _MAX_NGRAM_LENGTH):
        ngrams = (ngrams << 8) | chunk[shift : shift + len(row_keys)]
        keys.append(
            row_keys | ((ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS))
        )
    keys = np.concatenate(keys)
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized feature vectors in CSR form: column indices, values and row offsets.

    Features are the square roots of the counts of hashed byte n-grams of length 2 to 4.
    """
    space, padding, separator = (
        pa.scalar(text, texts.type) for text in (" ", " " * (_MAX_NGRAM_LENGTH - 1), "")
    )
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(padding, pc.ascii_lower(texts), space, separator)
    )
    # N-grams at the end of a text extend into the next text's leading padding, but never past it.
    padded = np.append(data, np.full(_MAX_NGRAM_LENGTH - 1, ord(" "), np.uint8))
    keys, counts = _count_ngrams(padded, offsets, 0)
    for chunk_start in range(_PIECE_BYTES, len(data), _PIECE_BYTES):
        chunk_keys, chunk_counts = _count_ngrams(padded, offsets, chunk_start)
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, chunk_counts))
    counts = counts.astype(np.float32)
    row_offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    values = np.sqrt(
        counts / np.repeat(segment_sums(counts, row_offsets), np.diff(row_offsets))
    )
    return keys & ((1 << _FEATURE_BITS) - 1), values, row_offsets


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for a few languages, else a well-separated random one."""
    num_bits = math.ceil(10 * math.log2(max(num_languages, 2)))
    num_splits = 2 ** max(num_languages - 1, 0) - 1
    if num_splits <= num_bits:
        return (
            2.0
            * ((np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None]) & 1)
            - 1
        )
    rng = np.random.default_rng(0)
    balanced_code = np.tile(np.resize([1.0, -1.0], num_languages)[:, None], num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _fit_bit_classifiers(code: np.ndarray, sample: pa.Table) -> np.ndarray:
    """Fit logistic regression weights for every bit with AdaGrad on one shard of the training sample."""
    sample = sample.sort_by([("lot", "ascending"), ("language", "ascending")])
    vectors = []
    for texts in iter_text_chunks(sample["text"].chunks):
        columns, values, row_offsets = _extract_features(texts)
        vectors += [
            (columns[start:end], values[start:end])
            for start, end in pairwise(row_offsets)
        ]
    targets = code[sample["language"].to_numpy()].astype(np.float32)
    weights = np.zeros((1 << _FEATURE_BITS, code.shape[1]), np.float32)
    squared_grads = np.full(len(weights), 1e-4, np.float32)
    num_steps = max(_EPOCHS * len(vectors), _MIN_STEPS)
    for step in range(num_steps):
        # Decay the learning rate to zero so that the last examples do not bias the choice between similar languages.
        lr = _LEARNING_RATE * (1 - step / num_steps)
        (columns, values), target = (
            vectors[step % len(vectors)],
            targets[step % len(vectors)],
        )
        active_weights = weights.take(columns, axis=0)
        errors = (target - np.tanh(values @ active_weights / 2)) / 2
        squared_grads[columns] += values**2 * np.mean(errors**2)
        weights[columns] = active_weights + np.outer(
            lr * values / np.sqrt(squared_grads[columns]), errors
        )
    return weights.T


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model.

    ``code`` and ``reliability`` have a row per language and a column per bit; ``weights`` has a row per bit.
    Model size depends only on the number of languages: half a megabyte per bit, with at most 100 bits.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(
        self, text: Column | str = "text", min_margin: float = MIN_MARGIN
    ) -> Column:
        """Classify the full text into a struct of ``lang``, its probability ``score``, ``ambiguous`` and ``rejected``.

        A text is ambiguous if the top two probabilities differ by less than ``min_margin``; ties are broken
        alphabetically. A text that is null or has no letters is ``und`` with score 0. Both kinds are rejected.
        A model trained without labels always predicts ``und``, but rejects only texts with no letters.
        N-grams are counted two megabytes at a time, so a very long text needs only a few times its size in memory.
        """

        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self._decode(texts, min_margin) for texts in iter_text_chunks(batches)
            )

        result_type = "lang string, score double, ambiguous boolean, rejected boolean"
        return arrow_udf(identify, result_type)(make_valid_utf8(text_or_empty(text)))

    def _margins(self, texts: pa.Array) -> np.ndarray:
        columns, values, row_offsets = _extract_features(texts)
        columns = columns.astype(np.intp)
        margins = [
            segment_sums(weights.take(columns) * values, row_offsets)
            for weights in self.weights
        ]
        return np.array(margins, np.float64).reshape(len(self.weights), len(texts)).T

    def _decode(self, texts: pa.Array, min_margin: float) -> pa.Array:
        logits = self._margins(texts)
        losses = np.logaddexp(0, -logits) @ (self.reliability * (self.code > 0)).T
        losses += np.logaddexp(0, logits) @ (self.reliability * (self.code < 0)).T
        probs = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        probs /= probs.sum(axis=1, keepdims=True)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        # Prepend two zero columns for "und" so that every text has a top score and a runner-up.
        probs = np.pad(probs * has_letter[:, None], [(0, 0), (2, 0)])
        runner_up, score = np.sort(probs, axis=1)[:, -2:].T
        lang = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        ambiguous = (score > 0) & (score - runner_up < min_margin)
        fields = {
            "lang": lang,
            "score": score,
            "ambiguous": ambiguous,
            "rejected": ambiguous | ~has_letter,
        }
        return pa.record_batch(fields).to_struct_array()

    def measure_reliability(self, sample: DataFrame) -> np.ndarray:
        """Estimate each bit's probability of being correct per language, normalized to a mean of 1 per language."""

        def sum_correct_probs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            correct = np.zeros(self.code.shape)
            for chunk in iter_row_chunks(batches):
                lang_ids = chunk["language"].to_numpy()
                np.add.at(
                    correct,
                    lang_ids,
                    (
                        1
                        + np.tanh(
                            self._margins(chunk["text"]) * self.code[lang_ids] / 2
                        )
                    )
                    / 2,
                )
            yield pa.record_batch(
                {"cell": np.arange(correct.size), "right": correct.ravel()}
            )

        totals = (
            sample.mapInArrow(sum_correct_probs, "cell long, right double")
            .groupBy("cell")
            .sum("right")
        )
        correct = np.ones(self.code.shape)
        for flat_index, total in totals.collect():
            correct.flat[flat_index] += total
        return correct / correct.mean(axis=1, keepdims=True)


def _sample_training_rows(
    docs: DataFrame, max_rows: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the sorted labels and a stratified sample of up to ``max_rows`` rows.

    The sample has the columns ``language`` (the label index), ``text`` and ``lot`` (the sampling hash).
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}")).select(
        col("lang").cast("string").alias("lang"),
        "text",
        xxhash64("doc_id", "text").alias("lot"),
    )
    counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > min(MAX_LANGUAGES, max_rows):
        raise ValueError(
            f"more than {min(MAX_LANGUAGES, max_rows)} different language labels"
        )
    languages = tuple(sorted(counts))
    fractions = [
        (lang, lang_id, max_rows / len(counts) / counts[lang])
        for lang_id, lang in enumerate(languages)
    ]
    fractions_df = docs.sparkSession.createDataFrame(
        fractions, "lang string, language int, share double"
    )
    sample = labelled.join(broadcast(fractions_df), "lang").where(
        col("lot") / 2.0**64 + 0.5 <= col("share")
    )
    return languages, sample.select("language", "text", "lot").orderBy(
        xxhash64("lot"), "language"
    ).limit(max_rows)


def _train(code: np.ndarray, sample: DataFrame) -> np.ndarray:
    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = _fit_bit_classifiers(code, shard)
        return pa.table(
            {
                "bit": np.arange(len(weights)),
                "weights": [row.tobytes() for row in weights],
            }
        )

    def average_weights(models: pa.Table) -> pa.Table:
        mean = np.mean(
            [
                np.frombuffer(row, np.float32)
                for row in sorted(models["weights"].to_pylist())
            ],
            axis=0,
        )
        return pa.table({"bit": models["bit"][:1], "weights": [mean.tobytes()]})

    num_shards = max(math.ceil(sample.count() / _ROWS_PER_LEARNER), 1)
    # Frequent languages were sampled from low hash values only, so rehash to interleave the languages evenly.
    shards = sample.withColumns(
        {"learner": pmod("lot", lit(num_shards)), "lot": xxhash64("lot")}
    )
    models = (
        shards.repartition(num_shards, "learner")
        .groupBy("learner")
        .applyInArrow(fit_shard, "bit long, weights binary")
    )
    weights = np.zeros((code.shape[1], 1 << _FEATURE_BITS), np.float32)
    for bit, row in (
        models.groupBy("bit")
        .applyInArrow(average_weights, "bit long, weights binary")
        .collect()
    ):
        weights[bit] = np.frombuffer(row, np.float32)
    return weights


def fit_language_identifier(
    docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LanguageIdentifier:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    At most ``max_rows`` rows are sampled by hash, balanced across languages where there is enough data.
    Models are trained on shards of the sample in parallel, and their weights are averaged. Every eighth text of a
    language is held out to measure bit reliability, since every bit fits its own training data. A language with
    fewer than eight texts weights all bits equally.
    """
    languages, sample = _sample_training_rows(docs, max_rows)
    code = build_codewords(len(languages))
    model = LanguageIdentifier(
        languages,
        code,
        np.zeros((0, 1 << _FEATURE_BITS), np.float32),
        np.ones(code.shape),
    )
    if len(languages) < 2:
        return model
    text_rank = dense_rank().over(
        Window.partitionBy("language").orderBy(xxhash64("text"))
    )
    sample = store(
        sample.withColumn("on_trial", text_rank % _TEXTS_PER_TRIAL == 0),
        "language-sample",
    )
    model = replace(model, weights=_train(code, sample.where("NOT on_trial")))
    return replace(
        model, reliability=model.measure_reliability(sample.where("on_trial"))
    )


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that the identifier rejects, without a shuffle. The remaining rows are unchanged."""
    return docs.where(~identifier.predict("text", min_margin)["rejected"])
