"""Score documents with an n-gram language model trained on the corpus, using a weighted backoff automaton.

The model is unpruned, so it is too large for a single machine. Each block of documents looks up the corpus
counts of its own n-grams, builds only the part of the automaton reachable from its texts (as in Allauzen, Mohri
and Roark, ACL 2003), and traverses it left to right to compute log-probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from funnelworks.llm.arrays import search_sorted, segment_sums, iter_row_chunks, spans
from funnelworks.llm.block_counts import (
    BLOCK_BYTES,
    CountedBlocks,
    estimate_block_count,
    get_corpus_counts,
)
from funnelworks.llm.corpus import KEY_TYPE, select_keyed_texts
from funnelworks.llm.words import hash_windows, hash_whitespace_words

ORDER = 3

# Hash of the end-of-text token, which also serves as the context for the first word of a text.
_END_TOKEN = 0
_ROOT_STATE = 0
_TOKENS_PER_LANE = 128


def compute_backoff_mass(context_counts: np.ndarray) -> np.ndarray:
    """Return the pseudo-counts each context reserves for backing off to the next lower order.

    Witten-Bell smoothing uses the number of distinct words that follow the context. That number grows as a power
    of the context count (Heaps' law), so approximating it avoids collecting all successors of "the" in one task.
    """
    return 8 * (context_counts + 1.0) ** 0.75


@dataclass(frozen=True)
class _Ngrams:
    """The distinct n-grams of one order in a token stream, sorted by hash.

    ``number_at`` maps each position to the index of the n-gram ending there, or -1 if there is none.
    ``position_of`` maps each n-gram to one of its end positions.
    """

    keys: np.ndarray
    number_at: np.ndarray
    position_of: np.ndarray


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text with zstd before the shuffle, since the default shuffle codec compresses prose poorly."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for chunk in iter_row_chunks(batches):
        compressed = pa.array(
            [compress(text) for text in chunk["text"].cast(pa.binary()).to_pylist()],
            pa.binary(),
        )
        yield chunk.drop_columns("text").append_column("packed", compressed)


def _decompress_texts(block: pa.Table) -> Iterator[pa.Array]:
    decompress = zstandard.ZstdDecompressor().decompress
    for chunk in block["packed"].chunks:
        yield pa.array(
            [decompress(text) for text in chunk.to_pylist()], pa.binary()
        ).view(pa.string())


def _extract_block_ngrams(
    block: pa.Table, order: int
) -> tuple[list[_Ngrams], np.ndarray]:
    """Return the n-grams of each order in the stream "end, text, end, text, ..., end" and the token count per text."""
    hashes, offsets = hash_whitespace_words(_decompress_texts(block))
    stream = np.insert(hashes, offsets, _END_TOKEN)
    lengths = np.diff(offsets) + 1
    doc_starts = offsets[:-1] + np.arange(len(block))
    levels = []
    for n in range(1, order + 1):
        num_skipped = max(n - 2, 0)
        ends = spans(doc_starts + 1 + num_skipped, np.maximum(lengths - num_skipped, 0))
        keys, ngram_ids = np.unique(
            hash_windows(stream, n)[ends - n + 1], return_inverse=True
        )
        id_by_position = np.full(len(stream), -1, np.int32)
        position_by_id = np.zeros(len(keys), np.int32)
        id_by_position[ends], position_by_id[ngram_ids] = ngram_ids, ends
        levels.append(_Ngrams(keys, id_by_position, position_by_id))
    levels[0].number_at[0] = levels[0].number_at[-1]
    return levels, lengths


def _count_training_ngrams(
    order: int, block: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return every n-gram in the block with its count in the block's training texts, which may be 0."""
    levels, lengths = _extract_block_ngrams(block, order)
    train_mask = np.append(False, np.repeat(~block["held_out"].to_numpy(), lengths))
    return [
        (
            ngrams.keys,
            np.bincount(
                ngrams.number_at[train_mask & (ngrams.number_at >= 0)],
                minlength=len(ngrams.keys),
            ),
        )
        for ngrams in levels
    ]


class _BackoffAutomaton:
    """A weighted automaton whose states are n-gram contexts, with the empty context as the root.

    Each n-gram seen in training is an arc from its context to its longest suffix that is a context. The arc is
    labelled with the last word and weighted by the smoothed log10 probability. A state with no arc for a word
    follows its failure arc to the next shorter context. The root has an arc for every word, including unseen ones.
    """

    def __init__(
        self,
        levels: Sequence[_Ngrams],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
    ) -> None:
        word_ids = levels[0].number_at
        self._order = len(levels)
        self._vocabulary = len(unigram_probs)
        state_offsets = 1 + np.cumsum([0, *map(len, counts[:-1])])
        self._failure_targets = np.full(state_offsets[-1], _ROOT_STATE)
        context_counts = np.concatenate([[0], *counts[:-1]])
        backoff_mass = compute_backoff_mass(context_counts)
        self._failure_weights = np.log10(backoff_mass / (context_counts + backoff_mass))

        probs = unigram_probs
        targets = np.full(self._vocabulary, _ROOT_STATE)
        if self._order > 1:
            targets = np.where(
                counts[0] > 0,
                state_offsets[0] + np.arange(self._vocabulary),
                _ROOT_STATE,
            )
        start_state = targets[word_ids[0]]
        arcs = [
            (
                self._arc_keys(_ROOT_STATE, np.arange(self._vocabulary)),
                np.log10(probs),
                targets,
            )
        ]
        for level in range(1, self._order):
            ends = levels[level].position_of
            lower_order_ids = levels[level - 1].number_at
            seen = counts[level] > 0
            sources = state_offsets[level - 1] + lower_order_ids[ends - 1]
            suffixes = lower_order_ids[ends]
            probs = (counts[level] + backoff_mass[sources] * probs[suffixes]) / (
                context_counts + backoff_mass
            )[sources]
            targets = targets[suffixes]
            if level < self._order - 1:
                states = state_offsets[level] + np.arange(len(ends))
                self._failure_targets[states] = state_offsets[level - 1] + suffixes
                targets = np.where(word_ids[ends] == word_ids[0], start_state, states)
            arcs.append(
                (
                    self._arc_keys(sources, word_ids[ends])[seen],
                    np.log10(probs[seen]),
                    targets[seen],
                )
            )

        keys, weights, targets = map(np.concatenate, zip(*arcs))
        sort_order = np.argsort(keys)
        self._keys = keys[sort_order]
        self._weights = weights[sort_order]
        self._targets = targets[sort_order]

    def _arc_keys(self, states, word_ids: np.ndarray) -> np.ndarray:
        return states * np.int64(self._vocabulary) + word_ids

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by one word, in place, and return the total weight of the arcs each one followed."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs, found = search_sorted(
                self._keys, self._arc_keys(states[pending], word_ids[pending])
            )
            weights[pending] += np.where(
                found, self._weights[arcs], self._failure_weights[states[pending]]
            )
            states[pending] = np.where(
                found, self._targets[arcs], self._failure_targets[states[pending]]
            )
            pending = pending[~found]
        return weights

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of every token in the stream except the first.

        The stream is split into lanes that advance in lockstep. A state depends only on the last order - 1 tokens,
        so a lane that consumes those first reaches the same state as a sequential traversal.
        """
        lane_starts = np.arange(1, len(word_ids), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), _ROOT_STATE)
        steps = range(1 - self._order, _TOKENS_PER_LANE)
        weights = [
            self._advance(states, word_ids.take(lane_starts + step, mode="clip"))
            for step in steps
        ]
        return np.stack(weights[self._order - 1 :], axis=1).ravel()[: len(word_ids) - 1]


def _score_block(order: int, block: pa.Table, lookup_results: pa.Table) -> pa.Table:
    levels, lengths = _extract_block_ngrams(block, order)
    counts = [get_corpus_counts(lookup_results, kind) for kind in range(order)]
    totals = lookup_results["words"][0].as_py()
    unigram_probs = (counts[0] + 1) / (
        totals["occurrences"] + totals["counted_keys"] + 1
    )
    word_ids = levels[0].number_at
    offsets = np.append(0, np.cumsum(lengths))
    return pa.table(
        {
            "doc_id": block["doc"].flatten()[0],
            "held_out": block["held_out"],
            "n_tokens": lengths,
            "n_known": segment_sums(
                (counts[0] > 0)[word_ids[1:]].astype(np.int64), offsets
            ),
            "train_tokens": np.full(len(block), totals["occurrences"]),
            "base_score": segment_sums(np.log10(unigram_probs)[word_ids[1:]], offsets),
            "score": segment_sums(
                _BackoffAutomaton(levels, counts, unigram_probs).traverse(word_ids),
                offsets,
            ),
        }
    )


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on rows where ``held_out`` is not true, then score every row.

    Tokens are whitespace-separated, ASCII-lowercased words plus one end token; a null or empty text has only the
    end token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the text's log10 probability) and ``base_score`` (the same under the add-one
    unigram model at the automaton's root). Both scores are 0 if there are no training rows. Words and n-grams are
    identified by 64-bit hashes. Duplicate rows are counted in training and scored once per occurrence.

    A task needs about 15 times ``block_bytes`` of memory per order; larger blocks reduce shuffle volume. An
    oversized text, or a group of rows with the same id and text, stays in one block and needs proportional memory.
    """
    if order < 1:
        raise ValueError("order must be at least 1")

    def score(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _score_block(order, block, lookup_results)

    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = select_keyed_texts(docs, held_out.alias("held_out"))
    compressed = texts.mapInArrow(
        _compress_texts, f"doc {KEY_TYPE}, held_out boolean, packed binary"
    )
    blocks = CountedBlocks(
        compressed,
        estimate_block_count(texts, block_bytes),
        partial(_count_training_ngrams, order),
    )
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long"
    )
    return blocks.apply(
        score, f"{schema}, base_score double, score double", words=blocks.totals(kind=0)
    )
