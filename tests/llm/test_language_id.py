"""Test language identification: codewords, held-out accuracy and undetermined texts."""

import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from funnelworks.llm import language_id, queries
from funnelworks.llm.language_id import (
    build_codewords,
    drop_unidentified,
    fit_language_identifier,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    counted,
    documents,
    lower_ascii,
    generate_text,
)

LANGUAGES = ("de", "en", "fr", "ru")


def make_labelled_docs(spark, rows):
    return documents(spark, rows, ", lang string")


def predict_languages(spark, identifier, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [
        row[1] for row in sorted(docs.select("doc_id", identifier.predict()).collect())
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(n, 5 + n % 40, lang), lang)
        for n, lang in enumerate(LANGUAGES * 100)
    ]
    rows += [(doc_id, text, None) for doc_id, text in make_edge_case_rows()] + [
        (None, None, "xx"),
        (7, "123", "yy"),
    ]
    return fit_language_identifier(make_labelled_docs(spark, rows), max_rows=200)


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (5, 8), (12, 14), (200, 18)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_codewords(languages)
    assert (
        (codewords[:, None] != codewords).sum(axis=2) + 99 * np.eye(languages)
    ).min() >= distance


def test_classifies_unseen_documents_using_the_full_text(spark, identifier):
    assert identifier.languages == LANGUAGES
    texts = [generate_text("unseen", 12, lang) for lang in LANGUAGES] + [
        generate_text(1, 300, "en") + " " + generate_text(2, 30_000, "de")
    ]
    predictions = predict_languages(spark, identifier, texts)
    assert [pred.lang for pred in predictions] == [*LANGUAGES, "de"]
    assert all(0.9 < pred.score <= 1 and not pred.rejected for pred in predictions)


def reference_predict(identifier, text):
    """Return the expected language and score by looping over n-grams, code bits and languages."""
    data = f"   {lower_ascii(text)}    ".encode()
    ngrams = [
        data[start : start + length]
        for start in range(len(data) - 3)
        for length in (2, 3, 4)
    ]
    counts = Counter(
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 15 for ngram in ngrams
    )
    margins = [
        sum(
            bit_weights[bucket] * (n / len(ngrams)) ** 0.5
            for bucket, n in counts.items()
        )
        for bit_weights in identifier.weights
    ]
    likelihoods = [
        np.exp(
            -sum(
                reliability * np.log1p(np.exp(-sign * margin))
                for sign, reliability, margin in zip(codeword, reliabilities, margins)
            )
        )
        for codeword, reliabilities in zip(identifier.code, identifier.reliability)
    ]
    return identifier.languages[np.argmax(likelihoods)], pytest.approx(
        max(likelihoods) / sum(likelihoods), abs=1e-4
    )


def test_predictions_match_reference_featurizer_and_weighted_decoder(spark, identifier):
    weighted_model = replace(
        identifier,
        reliability=np.random.default_rng(0).uniform(0.5, 1.5, identifier.code.shape),
    )
    texts = [
        f"{generate_text(n, 1, lang)} {generate_text(n, n % 3, 'fr').title()}"
        for n, lang in enumerate(LANGUAGES * 10)
    ]
    assert [pred[:2] for pred in predict_languages(spark, weighted_model, texts)] == [
        reference_predict(weighted_model, text) for text in texts
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 100])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, piece_bytes):
    texts = pa.array(
        ["", generate_text(1, 40, "ru"), "a", "", generate_text(2, 60).title()]
    )
    expected = language_id._extract_features(texts)
    monkeypatch.setattr(language_id, "_PIECE_BYTES", piece_bytes)
    assert all(map(np.array_equal, language_id._extract_features(texts), expected))


def test_ngram_extraction_limits_memory_growth_on_long_texts():
    def measure_peak_mb(megabytes):
        texts = pa.array([generate_text(1, 1000)[:1024] * 1024 * megabytes])
        tracemalloc.start()
        try:
            language_id._extract_features(texts)
            return tracemalloc.get_traced_memory()[1] >> 20
        finally:
            tracemalloc.stop()

    assert measure_peak_mb(24) - measure_peak_mb(4) < 2 * 20


def test_overfitted_bits_get_lower_reliability(spark):
    rows = [
        (n, generate_text(n, 20, "de" if lang == "de" else "en"), lang)
        for n, lang in enumerate(("a", "b", "de") * 200)
    ]
    model = fit_language_identifier(make_labelled_docs(spark, rows))
    separates_a_from_b = model.code[0] != model.code[1]
    ab_reliability = model.reliability[:2]
    assert (
        ab_reliability[:, separates_a_from_b].max() < 0.9
        and ab_reliability[:, ~separates_a_from_b].min() > 1.25
    )
    assert model.reliability[2] == pytest.approx(1, abs=0.1)


def test_single_example_languages_are_learned_with_uniform_reliability(spark):
    model = fit_language_identifier(
        make_labelled_docs(
            spark, [(1, generate_text(1, 200, lang), lang) for lang in LANGUAGES]
        )
    )
    assert (model.reliability == 1).all()
    predictions = predict_languages(
        spark, model, [generate_text("unseen", 50, lang) for lang in LANGUAGES]
    )
    assert tuple(pred.lang for pred in predictions) == LANGUAGES


def test_tie_resolves_to_first_language_and_is_ambiguous(spark, identifier):
    zero_weight_model = replace(
        identifier,
        weights=0 * identifier.weights,
        reliability=0 * identifier.reliability,
    )
    assert predict_languages(spark, zero_weight_model, ["word"]) == [
        ("de", 0.25, True, True)
    ]


def test_corrects_single_bit_error(spark, identifier):
    weights = identifier.weights.copy()
    weights[2] *= -1
    corrupted_model = type(identifier)(
        identifier.languages, identifier.code, weights, identifier.reliability
    )
    predictions = predict_languages(
        spark,
        corrupted_model,
        [generate_text("unseen", 40, lang) for lang in LANGUAGES],
    )
    assert tuple(pred.lang for pred in predictions) == LANGUAGES


def test_texts_without_letters_are_undetermined_and_dropped(spark, identifier):
    texts = [None, "", " \n", "12 + 34 = ?", "🎬 ½ \u0301"]
    assert {tuple(pred) for pred in predict_languages(spark, identifier, texts)} == {
        ("und", 0.0, False, True)
    }
    assert predict_languages(spark, identifier, ["漢"])[0].lang in LANGUAGES
    docs = documents(
        spark,
        [*enumerate(texts), (None, generate_text(1, 30)), (None, generate_text(1, 30))],
    )
    assert counted(drop_unidentified(docs, identifier), "doc_id", "score") == {
        (None, "own score"): 2
    }


def test_prediction_does_not_depend_on_neighbouring_rows(spark, identifier):
    texts = [text for _, text in make_edge_case_rows()]
    forward = predict_languages(spark, identifier, texts)
    backward = predict_languages(spark, identifier, texts[::-1])[::-1]
    assert [pred.score for pred in forward] == pytest.approx(
        [pred.score for pred in backward]
    )


def test_similar_languages_are_flagged_as_ambiguous(spark):
    rows = [
        (None, generate_text(n, 20, "de" if lang == "de" else "en"), lang)
        for n in range(20)
        for lang in ("a", "b", "de")
    ]
    ambiguous_pred, confident_pred = predict_languages(
        spark,
        fit_language_identifier(make_labelled_docs(spark, rows)),
        [generate_text(3, 20), generate_text(99, 20, "de")],
    )
    assert (
        ambiguous_pred.lang in "ab"
        and ambiguous_pred.ambiguous
        and ambiguous_pred.rejected
    )
    assert confident_pred.lang == "de" and not confident_pred.ambiguous


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "one", "en")], ("en", 1.0))]
)
def test_fits_with_zero_or_one_language(spark, rows, expected):
    identifier = fit_language_identifier(make_labelled_docs(spark, rows))
    assert predict_languages(spark, identifier, ["word", None]) == [
        (*expected, False, False),
        ("und", 0.0, False, True),
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents")
    evaluation_df = queries.predicted_languages(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    outcomes = counted(
        evaluation_df.where("held_out AND lang_pred != 'und'").selectExpr(
            "lang = lang_pred"
        )
    )
    assert outcomes.total() > 200
    assert outcomes[(True,)] >= 0.97 * outcomes.total()
