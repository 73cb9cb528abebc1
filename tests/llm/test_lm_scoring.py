"""Test the n-gram scoring automaton against the recursive formula it encodes."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from funnelworks.llm.lm_scoring import compute_backoff_mass, score_documents
from tests.llm.corpora import make_edge_case_rows, counted, documents, split_words

START, END = 1, 2


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for history, word in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.grams[history[start:], word] += 1
                self.contexts[history[start:]] += 1
        self.vocabulary = [word for history, word in self.grams if not history]

    def steps(self, text):
        tokens = (START, *split_words(text), END)
        return [
            (tokens[max(pos - self.order + 1, 0) : pos], tokens[pos])
            for pos in range(1, len(tokens))
        ]

    def chance(self, history, word):
        if not history:
            return (self.grams[(), word] + 1) / (
                self.contexts[()] + len(self.vocabulary) + 1
            )
        backoff_mass = compute_backoff_mass(self.contexts[history])
        smoothed_count = self.grams[history, word] + backoff_mass * self.chance(
            history[1:], word
        )
        return smoothed_count / (self.contexts[history] + backoff_mass)

    def report(self, text):
        steps = self.steps(text)
        n_known = sum(self.grams[(), word] > 0 for _, word in steps)
        base_score = sum(math.log10(self.chance((), word)) for _, word in steps)
        return (
            len(steps),
            n_known,
            self.contexts[()],
            base_score,
            sum(math.log10(self.chance(*step)) for step in steps),
        )


def generate_sentences(count):
    """Generate texts from a Markov chain in which each word has two likely successors."""
    rng, texts = random.Random(2), []
    for _ in range(count):
        words = [rng.randrange(30)]
        for _ in range(rng.randrange(40)):
            words.append(
                (7 * words[-1] + rng.choice([1, 2])) % 30
                if rng.random() < 0.9
                else rng.randrange(99)
            )
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


def test_reference_probabilities_sum_to_one_over_vocabulary_and_unknown_token():
    model = ReferenceModel(generate_sentences(50), 3)
    for history in [(), (START,), ("w1",), ("w1", "w8"), ("w8", "unseen")]:
        assert sum(
            model.chance(history, word) for word in [*model.vocabulary, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_across_blocks(spark, order):
    def by_id_and_length(row):
        return row[0] is not None, row[0] or 0, row[2]

    rows = [*enumerate(generate_sentences(150)), *make_edge_case_rows()]
    held_out_ids = {
        doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 3 == 0
    }
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], order
    )
    expected = [
        (doc_id, doc_id in held_out_ids, *model.report(text)) for doc_id, text in rows
    ]
    expected.sort(key=by_id_and_length)
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") % 3 == 0, order, block_bytes=4000
    )
    for actual_row, expected_row in zip(
        sorted(scored_df.collect(), key=by_id_and_length), expected, strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:])


def test_held_out_texts_score_above_unigram_baseline_and_reversed_texts(spark):
    texts = generate_sentences(600)
    rows = [
        *enumerate(texts),
        *[(-n, " ".join(texts[n].split()[::-1])) for n in range(1, 100)],
    ]
    scores = score_documents(documents(spark, rows), col("doc_id") < 100).toPandas()
    held_out = scores[scores.doc_id.between(1, 99)]
    reversed_texts = scores[scores.doc_id < 0]
    assert (
        held_out.score.sum()
        > 0.9 * held_out.base_score.sum()
        > reversed_texts.score.sum()
    )


def test_default_model_uses_two_words_of_context(spark):
    rows = [*enumerate(["a x b", "c x d"] * 40), (-1, "a x b"), (-2, "a x d")]
    scored_df = score_documents(documents(spark, rows), col("doc_id") < 0)
    scores = dict(scored_df.where("held_out").select("doc_id", "score").collect())
    assert scores[-1] > scores[-2] + 0.1


def test_empty_training_set_and_empty_table(spark):
    untrained_scores = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(True), order=3
    )
    assert counted(untrained_scores) == {
        (1, True, 3, 0, 0, 0.0, 0.0): 1,
        (2, True, 1, 0, 0, 0.0, 0.0): 1,
    }
    assert score_documents(documents(spark, [])).collect() == []
