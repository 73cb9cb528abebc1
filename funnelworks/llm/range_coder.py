"""An adaptive, context-mixing range coder for blocks of token ids.

Each block starts with a fresh model, so it can be decoded independently. Coding is sequential within a block, so
it is vectorized across blocks, with one array *lane* per block. All arithmetic uses integers, and operations run
in place where possible to keep the working arrays in the L1 cache.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

BLOCK_IDS = 4096
MAX_VOCABULARY = 1 << 20

_RECOUNT_POSITIONS = (0, 64, 256, 512, 1024, 2048, BLOCK_IDS)
_SLOT_BITS = 10
_LANES_IN_CACHE = 32

# Hot-loop constants are 0-d arrays so that NumPy does not convert them on every operation.
_COUNT_BITS = np.array(6, np.int32)
_FIELD_BITS = np.array(21, np.int32)
_FIELD_MASK = np.array((1 << _FIELD_BITS) - 1, np.int32)
_NO_PREDICTION = _FIELD_MASK.astype(np.uint32)
_SLOT_SHIFT = np.array(32 - _SLOT_BITS, np.uint32)
_SIGN_SHIFT = np.array(31, np.int32)
_LEARNING_SHIFT = np.array(6, np.int32)
_HASH_FACTORS = [
    np.array(factor).astype(np.int32) for factor in (0x9E3779B1, 0x85EBCA6B)
]
_WORD_BITS = np.array(32, np.uint64)
_WORD_RADIX = np.array(1 << 32, np.uint64)


class Workspace:
    """Scratch buffers reused across calls, because allocating them costs about as much as the coding itself."""

    def __init__(self) -> None:
        self._buffers: dict[str, np.ndarray] = {}

    def array(self, name: str, rows: int, lanes: int, dtype: type) -> np.ndarray:
        """Return an uninitialized array, invalidating the previous array with the same name."""
        if (
            len(self._buffers.get(name, ())) <= rows * lanes
            or self._buffers[name].dtype != dtype
        ):
            # Over-allocate to leave room for more lanes; untouched pages use no physical memory.
            self._buffers[name] = np.empty(2 * rows * lanes, dtype)
        return self._buffers[name][: rows * lanes].reshape(rows, lanes)


class _MixtureModel:
    """Mixes order-0, order-1 and order-2 predictions into frequency intervals (*shares*) for the next id.

    Order 0 defines the *base* cumulative frequency table: one unit per vocabulary id, followed by 64 units per
    observed occurrence, in id order. Counts are refreshed each time the coded part of the block doubles.
    Orders 1 and 2 each predict the id that last followed the same one- or two-id context since that refresh, and
    add their weight to its frequency. Every hit or miss moves a weight towards the odds that its order is correct.
    """

    def __init__(self, lanes: int, vocabulary: int, workspace: Workspace) -> None:
        self._lanes, self._vocabulary = lanes, vocabulary
        self.ids = workspace.array(
            "ids", BLOCK_IDS, lanes, np.min_scalar_type(vocabulary - 1)
        )
        self._shares = workspace.array("shares", BLOCK_IDS // 2 + 1, lanes, np.int64)
        self._contexts = np.zeros((2, lanes), np.int32)
        self._weights = np.full((2, lanes), vocabulary >> 3, np.int32)
        # Each hash slot packs a context's check bits (high) and the base start of the id that last followed it (low).
        self._followers = workspace.array(
            "followers", 2 << _SLOT_BITS, lanes, np.int32
        ).ravel()
        self._first_slots = (
            np.arange(2 * lanes, dtype=np.uint32).reshape(2, -1) << _SLOT_BITS
        )
        self._last_unit = np.array(vocabulary - 1, np.int32)

    def stretches(self) -> Iterator[range]:
        """Yield the position ranges between count refreshes. All earlier ids must be set before requesting one."""
        for start, end in pairwise(_RECOUNT_POSITIONS):
            self._base_total = np.array(
                self._vocabulary + (start << _COUNT_BITS), np.int32
            )
            self._reward = np.array(self._base_total >> _LEARNING_SHIFT)
            self._followers.fill(-1)
            yield range(start, end)

    def _by_lane(self, positions: slice, lanes: slice) -> np.ndarray:
        """Return a slice of the ids with one row per lane. Copying first keeps the transpose within the cache."""
        return self.ids[positions, lanes].copy().T

    def _counts(
        self, positions: range
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each lane group with the lane index, count and interval of each distinct id before ``positions``.

        Lane indices are relative to the group. An interval packs the id, base start and base size into one integer.
        """
        for first_lane in range(0, self._lanes, _LANES_IN_CACHE):
            lanes = slice(first_lane, first_lane + _LANES_IN_CACHE)
            sorted_ids = self._by_lane(slice(positions.start), lanes).copy()
            sorted_ids.sort(axis=1)
            is_run_start = np.ones(sorted_ids.shape, bool)
            np.not_equal(sorted_ids[:, 1:], sorted_ids[:, :-1], out=is_run_start[:, 1:])
            run_starts = np.flatnonzero(is_run_start)
            counts = np.diff(run_starts, append=sorted_ids.size)
            rows = run_starts // max(positions.start, 1)
            starts = self._vocabulary + (
                run_starts - rows * positions.start << _COUNT_BITS
            )
            ids = sorted_ids.take(run_starts).astype(np.int64)
            yield lanes, rows, counts, (
                ids << _FIELD_BITS | starts
            ) << _FIELD_BITS | counts << _COUNT_BITS

    def base_shares(self, positions: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Look up the base interval start and size of the ids at each position (encoder only)."""
        result = self._shares[: len(positions)]
        interval_by_id = np.arange(self._vocabulary) << _FIELD_BITS | 1
        for lanes, rows, _, intervals in self._counts(positions):
            lane_values = self._by_lane(
                slice(positions.start, positions.stop), lanes
            ).astype(np.int64, order="C")
            seen_ids = intervals >> 2 * _FIELD_BITS
            offsets = np.searchsorted(rows, np.arange(len(lane_values) + 1))
            default_intervals = seen_ids << _FIELD_BITS | 1
            for row, (start, end) in zip(lane_values, pairwise(offsets.tolist())):
                interval_by_id[seen_ids[start:end]] = intervals[start:end]
                row[:] = interval_by_id[row]
                interval_by_id[seen_ids[start:end]] = default_intervals[start:end]
            result[:, lanes] = lane_values.T
        return map(_pop_start_and_size, result)

    def lay_base_line(self, positions: range) -> None:
        """Build the decoder's lookup table: per lane, a sentinel for unseen ids, then an interval per occurrence."""
        table = self._shares[: positions.start + 1].reshape(
            self._lanes, positions.start + 1
        )
        table[:, 0] = (
            _FIELD_MASK.astype(np.int64) << _FIELD_BITS | _FIELD_MASK
        ) << _FIELD_BITS | 1
        for lanes, _, counts, intervals in (
            self._counts(positions) if positions.start else ()
        ):
            table[lanes, 1:] = np.repeat(intervals, counts).reshape(-1, positions.start)
        self._line_origins = (
            np.arange(self._lanes) * table.shape[1] + 1 << _COUNT_BITS
        ) - self._vocabulary

    def predict(self) -> np.ndarray:
        """Look up the order-1 and order-2 predictions for the next position and return the total frequency."""
        slots = self._contexts.view(np.uint32) >> _SLOT_SHIFT
        slots += self._first_slots
        self._slots = slots.astype(np.intp)
        self._predicted = self._followers.take(self._slots, mode="wrap")
        self._checks = self._contexts << _FIELD_BITS
        self._predicted ^= self._checks
        self._boosts = (self._predicted.view(np.uint32) < _NO_PREDICTION).astype(
            np.int32
        )
        self._boosts *= self._weights
        return _sum_orders(self._base_total, self._boosts)

    def locate(
        self, position: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode and store the id whose mixed interval contains each target, and return its base start and size."""
        # Map targets to the base table by subtracting preceding boosts. A target inside a boost maps to its start.
        order1_start = self._predicted[0]
        order2_start = self._predicted[1]
        without_order1 = _remove_boost_interval(targets, order1_start, self._boosts[0])
        base_targets = _remove_boost_interval(
            targets - self._boosts[1], order1_start, self._boosts[0]
        )
        np.maximum(
            base_targets,
            np.minimum(without_order1, order2_start, out=without_order1),
            out=base_targets,
        )
        indices = np.maximum(base_targets, self._last_unit).astype(np.intp)
        indices += self._line_origins
        indices >>= _COUNT_BITS
        intervals = self._shares.take(indices, mode="clip")
        starts, sizes = _pop_start_and_size(intervals)
        intervals >>= _FIELD_BITS
        # An unseen id and its start both equal the base target; a counted id and its start never exceed it.
        self.ids[position] = np.minimum(intervals.astype(np.int32), base_targets)
        return np.minimum(starts, base_targets, out=starts), sizes

    def observe(
        self, position: int, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the base intervals of the ids at ``position`` to mixed intervals and update the model."""
        self._checks |= starts
        self._followers[self._slots] = self._checks
        deltas, boosts = self._predicted, self._boosts
        deltas -= starts
        hits = np.logical_not(deltas).astype(np.int32)
        deltas >>= _SIGN_SHIFT
        deltas &= boosts
        mixed_starts = _sum_orders(starts, deltas)
        hit_boosts = np.multiply(boosts, hits, out=deltas)
        mixed_sizes = _sum_orders(sizes, hit_boosts)

        boosts -= hit_boosts
        boosts >>= _LEARNING_SHIFT
        hits *= self._reward
        hits -= boosts
        self._weights += hits
        ids = self.ids[position].astype(np.int32)
        order1_hash = self._contexts[0]
        order2_hash = self._contexts[1]
        np.multiply(
            np.add(order1_hash, ids, out=order2_hash), _HASH_FACTORS[1], out=order2_hash
        )
        np.multiply(ids, _HASH_FACTORS[0], out=order1_hash)
        return mixed_starts, mixed_sizes


def _sum_orders(base: np.ndarray, by_order: np.ndarray) -> np.ndarray:
    """Add the order-1 and order-2 terms to the order-0 term, returning uint64 to match the coder's range."""
    total = by_order[0] + by_order[1]
    total += base
    return total.astype(np.uint64)


def _remove_boost_interval(
    targets: np.ndarray, start: np.ndarray, boost: np.ndarray
) -> np.ndarray:
    """Remap cumulative frequency targets after removing the interval ``[start, start + boost)``."""
    shifted = targets - boost
    return np.maximum(shifted, np.minimum(targets, start), out=shifted)


def _pop_start_and_size(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack start and size from the two low bit fields. Shifts ``shares`` right by one field in place."""
    sizes = shares.astype(np.int32)
    sizes &= _FIELD_MASK
    shares >>= _FIELD_BITS
    starts = shares.astype(np.int32)
    starts &= _FIELD_MASK
    return starts, sizes


def encode_blocks(
    blocks: Sequence[np.ndarray], vocabulary: int, workspace: Workspace | None = None
) -> list[bytes]:
    """Compress blocks of at most ``BLOCK_IDS`` ids below ``vocabulary``. Shorter blocks are zero-padded."""
    lanes = len(blocks)
    workspace = workspace or Workspace()
    model = _MixtureModel(lanes, vocabulary, workspace)
    for first_lane in range(0, lanes, _LANES_IN_CACHE):
        group = np.zeros(
            (min(lanes - first_lane, _LANES_IN_CACHE), BLOCK_IDS), np.uint32
        )
        for row, block in zip(group, blocks[first_lane : first_lane + len(group)]):
            row[: len(block)] = block
        if not group.max() < vocabulary <= MAX_VOCABULARY:
            raise ValueError(
                f"ids must lie below the vocabulary size, and that may not exceed {MAX_VOCABULARY}"
            )
        model.ids[:, first_lane : first_lane + len(group)] = group.T

    # Sum the 64-bit lower bound between renormalizations. The partial sums overlap by a word and are merged at the end.
    low = np.zeros(lanes, np.uint64)
    width = np.full(lanes, 2**64 - 1, np.uint64)
    sums = workspace.array("sums", BLOCK_IDS + 2, lanes, np.uint64)
    cursors = np.arange(lanes)
    for positions in model.stretches():
        for position, (base_starts, base_sizes) in zip(
            positions, model.base_shares(positions)
        ):
            width //= model.predict()
            starts, sizes = model.observe(position, base_starts, base_sizes)
            starts *= width
            low += starts
            width *= sizes
            renorm_lanes = (width < _WORD_RADIX).nonzero()[0]
            indices = cursors[renorm_lanes]
            sums.ravel()[indices], low[renorm_lanes], cursors[renorm_lanes] = (
                low[renorm_lanes],
                0,
                indices + lanes,
            )
            width[renorm_lanes] <<= _WORD_BITS
    sums.ravel()[cursors] = low
    return _propagate_carries(sums, cursors // max(lanes, 1) + 1)


def _propagate_carries(sums: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Add each column's first ``lengths`` partial sums, staggered by one word, and serialize as 32-bit words."""
    carry = np.zeros(len(lengths), np.uint64)
    for row in reversed(range(lengths.max(initial=0))):
        partial_sum = sums[row] * (row < lengths)
        carry += partial_sum.astype(np.uint32)
        sums[row + 1] = carry
        carry = (carry >> _WORD_BITS) + (partial_sum >> _WORD_BITS)
    sums[0] = carry
    return [
        column[: length + 1].astype("<u4").tobytes()
        for column, length in zip(sums.T, lengths)
    ]


def decode_blocks(
    payloads: Sequence[bytes], vocabulary: int, workspace: Workspace | None = None
) -> np.ndarray:
    """Decode each payload into a row of ``BLOCK_IDS`` ids.

    The result is a view into the workspace. A corrupt payload produces incorrect ids rather than an error.
    """
    lanes = len(payloads)
    aligned_payloads = [payload[: len(payload) & -4] for payload in payloads]
    words = np.frombuffer(b"".join([*aligned_payloads, bytes(8)]), "<u4")
    cursors = np.cumsum([0, *map(len, aligned_payloads)])[:-1] // 4 + 2
    code = words[cursors - 2].astype(np.uint64) << 32 | words[cursors - 1]
    width = np.full(lanes, 2**64 - 1, np.uint64)
    model = _MixtureModel(lanes, vocabulary, workspace or Workspace())
    for positions in model.stretches():
        model.lay_base_line(positions)
        for position in positions:
            totals = model.predict()
            width //= totals
            targets = code // width
            totals -= 1
            targets = np.minimum(targets, totals, out=targets).astype(np.int32)
            starts, sizes = model.observe(position, *model.locate(position, targets))
            starts *= width
            code -= starts
            width *= sizes
            renorm_lanes = (width < _WORD_RADIX).nonzero()[0]
            indices = cursors[renorm_lanes]
            code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words.take(
                indices, mode="clip"
            )
            cursors[renorm_lanes] = indices + 1
            width[renorm_lanes] <<= _WORD_BITS
    return model.ids.T
