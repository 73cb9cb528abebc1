"""Cached tokenization that encodes each distinct word only once per task.

Byte-level BPE splits text with ``SPLIT_PATTERN`` and encodes each match independently. Some positions are match
boundaries regardless of context, so the *segments* between them can be encoded separately and cached.
"""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_text_chunks,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text scanned for uncached segments per batch.
RUN_BYTES = 12 << 20

_REMEMBERED_BYTES = 8 << 20
_CACHE_SHARDS = 16
_EMPTY_BINARY_ARRAY = pa.array([], pa.binary())
# Unicode versions vary between libraries, so fast paths rely only on letters already defined in Unicode 3.2.
_IS_LETTER = np.array(
    [
        c.isalpha() and unicodedata.ucd_3_2_0.category(c)[0] == "L"
        for c in map(chr, range(1 << 16))
    ]
)

# Maps an array of strings to each string's token ids, packed as 32-bit integers.
EncodeFn = Callable[[pa.Array], pa.Array]


def format_character_ranges(code_points: np.ndarray) -> str:
    """Format ascending code points as the body of a regex character class. They must not need escaping."""
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


_SINGLE_MATCH_PATTERN = f"^ ?(?:[{format_character_ranges(np.flatnonzero(_IS_LETTER))}]+|[0-9]+|[[:punct:]]+)$"


def encode_by_kind(
    strings: pa.Array, kinds: np.ndarray, encode: Callable[[int, pa.Array], pa.Array]
) -> pa.Array:
    """Group strings by kind (an integer below 256), call ``encode`` per group and return results in input order."""
    kinds = np.asarray(kinds).astype(np.uint8)
    order = np.argsort(kinds, kind="stable")
    grouped = strings.take(order)
    offsets = lengths_to_offsets(np.bincount(kinds))
    encoded = [
        encode(kind, grouped[start:end])
        for kind, (start, end) in enumerate(pairwise(offsets))
        if start < end
    ]
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return pa.concat_arrays([_EMPTY_BINARY_ARRAY, *encoded]).take(inverse_order)


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [text.as_buffer().to_pybytes().decode(errors="replace") for text in texts]
        )
    return texts


def find_segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of segment boundaries.

    Splits between texts, between a one- or two-byte letter and non-letter ASCII, and where ASCII whitespace begins.
    """
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    may_end_space = is_space.copy()
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= data[:-2] - np.uint8(0xE1) < 3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_other_ascii = ~is_letter & (data < 0x80)
    is_boundary[1:-1] = (is_space[1:] & ~may_end_space[:-1]) | (
        is_letter[:-1] & is_other_ascii[1:]
    )
    lead_idx = np.flatnonzero((data[:-2] >> 5 == 0b110) & is_other_ascii[2:])
    is_boundary[lead_idx + 2] |= _IS_LETTER[
        (data[lead_idx] & 0x1F) * np.int64(64) + (data[lead_idx + 1] & 0x3F)
    ]
    # Split the last whitespace character before a word from its run. Only a literal space stays attached to the word.
    is_space_before_word = is_space[:-1] & is_letter[1:]
    is_boundary[:-2] |= is_space_before_word
    is_boundary[1:-1] |= is_space_before_word & (data[:-1] != 0x20)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class SegmentEncoder:
    """Tokenizes texts by encoding their deduplicated segments. Invalid UTF-8 is replaced with U+FFFD.

    ``encode_matches`` handles segments known to be a single pattern match, such as a word with a leading space, and
    ``encode_texts`` handles the few others. The first few megabytes of segments, which include the frequent words,
    are cached across calls. The cache is sharded by last byte and length to keep each hash table small.
    """

    def __init__(self, encode_matches: EncodeFn, encode_texts: EncodeFn) -> None:
        self._encoders = encode_texts, encode_matches
        self._shelves = [(_EMPTY_BINARY_ARRAY, _EMPTY_BINARY_ARRAY)] * _CACHE_SHARDS

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and per-text offsets for each chunk of about 1 MB of text."""
        for batch in iter_text_chunks([_sanitize_utf8(texts)], RUN_BYTES):
            chunks = [
                _dictionary_encode_segments(chunk)
                for chunk in iter_text_chunks([batch])
            ]
            distinct = pa.concat_arrays([segments.dictionary for segments, _ in chunks])
            data, offsets = get_bytes_and_offsets(distinct)
            ids = encode_by_kind(
                distinct,
                (data[offsets[1:] - 1] + np.diff(offsets)) % _CACHE_SHARDS,
                self._recall,
            )
            for segments, text_offsets in chunks:
                id_bytes, offsets = get_bytes_and_offsets(ids.take(segments.indices))
                yield id_bytes.view(np.int32), offsets[text_offsets] // 4
                ids = ids[len(segments.dictionary) :]

    def _recall(self, shard: int, segments: pa.Array) -> pa.Array:
        """Return packed token ids for the segments of one cache shard, encoding each distinct cache miss once."""
        cached_segments, cached_ids = self._shelves[shard]
        indexed = pa.concat_arrays([cached_segments, segments]).dictionary_encode()
        new_segments = indexed.dictionary[len(cached_segments) :].view(pa.string())
        is_single_match = pc.match_substring_regex(new_segments, _SINGLE_MATCH_PATTERN)
        new_ids = encode_by_kind(
            new_segments,
            is_single_match,
            lambda kind, group: self._encoders[kind](group),
        )
        ids = pa.concat_arrays([cached_ids, new_ids])
        cache_size = (
            np.searchsorted(
                get_bytes_and_offsets(indexed.dictionary)[1],
                _REMEMBERED_BYTES / _CACHE_SHARDS,
            )
            - 1
        )
        self._shelves[shard] = indexed.dictionary[:cache_size], ids[:cache_size]
        return ids.take(indexed.indices[len(cached_segments) :])


def _dictionary_encode_segments(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, text_offsets = get_bytes_and_offsets(texts)
    segment_offsets = find_segment_offsets(data, text_offsets)
    return to_binary_array(data, segment_offsets).dictionary_encode(), np.searchsorted(
        segment_offsets, text_offsets
    )
