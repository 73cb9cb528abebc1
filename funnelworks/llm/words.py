"""Vectorized tokenization and 64-bit hashing of words and shingles for batches of texts."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelworks.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    spans,
    iter_text_chunks,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def not_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII letters, digits and non-ASCII bytes in lowercased text."""
    return (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of ASCII-lowercased texts. ``edges`` interleaves each word's start and end byte offsets."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        # Padding separates the texts and keeps an 8-byte read from any position in a word in bounds.
        space, padding, separator = (
            pa.scalar(text, texts.type) for text in (" ", " " * 8, "")
        )
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(
                space, pc.ascii_lower(texts), padding, separator
            )
        )
        word_mask = is_word_byte(data)
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        return cls(data, edges, np.searchsorted(edges, offsets) // 2)

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over all of its bytes in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            return mix64(
                mix64(blocks[starts] << excess_bits)
                + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER
            )

        starts, ends = self.edges[::2], self.edges[1::2]
        lengths = ends - starts
        hashes = hash_blocks(starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_indices] - 1) >> 3
        block_starts = np.repeat(starts[long_indices], extra_blocks) + 8 * spans(
            np.ones_like(extra_blocks), extra_blocks
        )
        hashes[long_indices] += np.add.reduceat(
            hash_blocks(
                block_starts, np.repeat(ends[long_indices], extra_blocks) - block_starts
            ),
            lengths_to_offsets(extra_blocks)[:-1],
        )
        return hashes

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a string array."""
        edges = np.append(self.edges, len(self.data))
        return to_binary_array(self.data, edges).take(2 * indices).view(pa.string())


def hash_whitespace_words(arrays: Iterable[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on whitespace and return the word hashes and per-text offsets. Requires at least one text."""
    hashes, word_counts = [], []
    for texts in iter_text_chunks(arrays):
        words = Words.of(texts, not_whitespace)
        hashes.append(words.hashes())
        word_counts.append(np.diff(words.bounds))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(word_counts))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` values, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


def find_shingle_starts(
    text_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each ``width``-word shingle and per-text offsets. Shingles never span texts."""
    shingle_counts = np.maximum(np.diff(text_offsets) - width + 1, 0)
    return spans(text_offsets[:-1], shingle_counts), lengths_to_offsets(shingle_counts)
