"""Helpers for text batches stored as flat numpy arrays, where n + 1 ``offsets`` delimit n segments."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each of ``indices``."""
    return np.searchsorted(offsets, indices, side="right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``targets`` in a sorted, non-empty array. Return their indices and a mask of those found."""
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_type = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer, offset_type, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunk_slices(
    offsets: np.ndarray, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole segments, each at most ``chunk_size`` plus one segment. Lengths count as at least 128."""
    starts = lengths_to_offsets(np.maximum(np.diff(offsets), 128))[:-1]
    chunk_starts = np.flatnonzero(run_start_mask(starts // chunk_size)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(starts)]))


def iter_text_chunks(
    arrays: Iterable[pa.Array], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in chunks of about ``chunk_size`` bytes to limit per-task memory usage."""
    for texts in arrays:
        yield from (
            texts[row_slice]
            for row_slice in iter_chunk_slices(
                get_bytes_and_offsets(texts)[1], chunk_size
            )
        )


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Chunk record batches by the size of their ``text`` column, as in ``iter_text_chunks``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_chunk_slices(
                get_bytes_and_offsets(batch["text"])[1], chunk_size
            )
        )
