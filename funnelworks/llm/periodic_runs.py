"""Detect and collapse periodic runs of repeated words, as produced by looping generators and broken scrapers.

In a run of period q, every word equals the word q positions later. Each period therefore needs only one probe per
minimum-length run, giving n / 2q probes per period and a harmonic sum overall. When a probe matches, two
constant-time longest common extension queries, one in each direction, recover the full run.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, when

from funnelworks.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
    to_list_array,
    find_segment_indices,
    get_bytes_and_offsets,
    iter_row_chunks,
    run_start_mask,
    spans,
)
from funnelworks.llm.common_extensions import CommonExtensionIndex
from funnelworks.llm.corpus import text_or_empty
from funnelworks.llm.words import not_whitespace

MIN_WORDS = 24
MIN_REPEATS = 3

_RUN_TYPE = "struct<start: long, length: long, period: long>"
_PROBES_PER_BATCH = 1 << 18


def _iter_probe_batches(
    offsets: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield probe positions with their periods and strides, in batches of bounded size.

    The stride is the minimum number of words in a run that match the word one period later. Positions account for
    a separator before each text.
    """
    sizes = np.diff(offsets)
    max_periods = np.where(sizes >= min_words, sizes // min_repeats, 0)
    text_indices = np.repeat(np.arange(len(sizes)), max_periods)
    periods = spans(np.ones_like(max_periods), max_periods)
    strides = np.maximum(min_words, min_repeats * periods) - periods
    counts = (sizes[text_indices] - periods) // strides
    separators = offsets[text_indices] + text_indices
    for chunk in iter_chunk_slices(lengths_to_offsets(counts), _PROBES_PER_BATCH):
        origin, period, stride = (
            np.repeat(values[chunk], counts[chunk])
            for values in (separators, periods, strides)
        )
        yield origin + stride * spans(
            np.ones_like(counts[chunk]), counts[chunk]
        ), period, stride


def _find_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int, min_repeats: int
) -> tuple[np.ndarray, ...]:
    """Return the start, length and period of each run in dictionary-encoded texts, sorted by start, then period."""
    symbols = np.insert(
        word_ids, offsets[:-1], len(word_ids) + np.arange(len(offsets) - 1)
    )
    forward_index = CommonExtensionIndex(symbols)
    backward_index = CommonExtensionIndex(symbols[::-1])
    candidate_batches = [np.zeros((3, 0), np.int64)]
    for positions, periods, strides in _iter_probe_batches(
        offsets, min_words, min_repeats
    ):
        matches = np.flatnonzero(symbols[positions] == symbols[positions + periods])
        positions = positions[matches]
        periods = periods[matches]
        strides = strides[matches]
        backward_lengths = backward_index.lengths(
            len(symbols) - positions, len(symbols) - positions - periods
        )
        match_lengths = backward_lengths + forward_index.lengths(
            positions, positions + periods
        )
        is_first_probe = backward_lengths < strides
        candidates = np.stack(
            [positions - backward_lengths, match_lengths + periods, periods]
        )
        candidate_batches.append(
            candidates[:, is_first_probe & (match_lengths >= strides)]
        )
    candidates = np.concatenate(candidate_batches, axis=1)
    starts, lengths, periods = candidates[:, np.lexsort(candidates[::-1])]
    # Deduplicate: multiples of a run's period match the same span (Fine and Wilf, 1965) and sort after it.
    is_run = run_start_mask(starts) | run_start_mask(lengths)
    starts = (
        starts - 1 - find_segment_indices(offsets + np.arange(len(offsets)), starts)
    )
    return starts[is_run], lengths[is_run], periods[is_run]


def _split_words_and_whitespace(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into word and whitespace tokens. Return the tokens, per-text offsets and indices of word tokens."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = not_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return (
        to_binary_array(data, bounds),
        np.searchsorted(bounds, offsets),
        np.flatnonzero(in_word[bounds[:-1]]),
    )


def _collapse_batches(
    min_words: int, min_repeats: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_row_chunks(batches):
        tokens, token_offsets, word_indices = _split_words_and_whitespace(chunk["text"])
        word_ids = tokens.take(word_indices).dictionary_encode().indices.to_numpy()
        offsets = np.searchsorted(word_indices, token_offsets)
        starts, lengths, periods = _find_runs(word_ids, offsets, min_words, min_repeats)

        keep_mask = np.ones(len(tokens), bool)
        repeat_indices = word_indices[spans(starts + periods, lengths - periods)]
        keep_mask[repeat_indices] = keep_mask[repeat_indices - 1] = False
        data, byte_offsets = get_bytes_and_offsets(tokens.filter(keep_mask))
        runs = {
            "start": starts - offsets[find_segment_indices(offsets, starts)],
            "length": lengths,
            "period": periods,
        }
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(offsets),
                "runs": to_list_array(
                    pa.record_batch(runs).to_struct_array(),
                    np.searchsorted(starts, offsets),
                ),
                "text": to_binary_array(
                    data, byte_offsets[lengths_to_offsets(keep_mask)[token_offsets]]
                ).view(pa.string()),
            }
        )


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Collapse each run to its first period, returning ``doc_id``, ``n_words``, ``runs`` and the cleaned ``text``.

    Words are split on ASCII whitespace and compared bytewise. A run is a maximal periodic span of at least
    ``min_words`` words and at least ``min_repeats`` times its smallest period. Runs have a ``start`` (zero-based word
    index), ``length`` and ``period``, are sorted by start and then period, and may overlap. Removing a word also
    removes the whitespace before it; all other bytes are preserved.

    A null text is treated as empty and has no runs. Rows are never shuffled or compared with each other, so duplicate
    rows and ids need no special handling. A task processes 1 MB of text at a time, or a single longer text, and needs
    about 25 times that in memory. A text of n words takes O(n log n) time regardless of how repetitive it is.
    """
    if min_repeats < 2:
        raise ValueError("a run holds its period at least twice")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    schema = f"doc_id long, n_words long, runs array<{_RUN_TYPE}>, text string"
    return texts.mapInArrow(partial(_collapse_batches, min_words, min_repeats), schema)


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            best["length"] * run["period"] >= run["length"] * best["period"], best
        ).otherwise(run)

    return aggregate(runs, lit(None).cast(_RUN_TYPE), pick_more_repeated)
