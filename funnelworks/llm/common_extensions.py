"""Longest common extension (LCE) queries using a difference cover (Burkhardt and Kärkkäinen, CPM 2003).

Only the suffixes that start in the cover are sorted, about a fifth of the total. Any two positions both land in the
cover after a shift smaller than ``MODULUS``; a range minimum query over the sorted samples gives the remaining length.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every remainder modulo 31 is the difference of two of its members.
MODULUS = 31
DIFFERENCE_COVER = np.array([0, 1, 3, 8, 12, 18])

# Maps each difference d to a cover member c such that (c + d) % MODULUS is also in the cover.
_COVER_START_BY_DIFFERENCE = np.zeros(MODULUS, np.int64)
_COVER_START_BY_DIFFERENCE[(DIFFERENCE_COVER - DIFFERENCE_COVER[:, None]) % MODULUS] = (
    DIFFERENCE_COVER[:, None]
)


def _rank_by_prefix_doubling(prefixes: np.ndarray) -> list[np.ndarray]:
    """Rank the samples by their first MODULUS, 2 * MODULUS, 4 * MODULUS, ... symbols, until all ranks are unique."""
    levels = [
        np.unique(
            prefixes.view(f"S{prefixes.strides[0]}").ravel(), return_inverse=True
        )[1]
    ]
    while levels[-1].max() < len(prefixes) - 1:
        ranks = levels[-1]
        stride = len(DIFFERENCE_COVER) << len(levels) - 1
        rank_pairs = ranks << 32
        rank_pairs[:-stride] |= ranks[stride:]
        levels.append(np.unique(rank_pairs, return_inverse=True)[1])
    return levels


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table whose row k holds the minimum of the 2**k values starting at each position."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table


class CommonExtensionIndex:
    """Index for constant-time longest common extension queries over an array of non-negative symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        num_periods = len(symbols) // MODULUS + 2
        # Padding symbols are all distinct, so every comparison stops at the padding.
        padding = -1 - np.arange((num_periods + 1) * MODULUS - len(symbols))
        self._windows = sliding_window_view(
            np.concatenate([symbols, padding], dtype=np.int32), MODULUS
        )
        samples = (MODULUS * np.arange(num_periods)[:, None] + DIFFERENCE_COVER).ravel()
        *prefix_ranks, self._ranks = _rank_by_prefix_doubling(self._windows[samples])

        order = np.empty_like(self._ranks)
        order[self._ranks] = np.arange(len(order))
        left, right = order[:-1], order[1:]
        for level, ranks in reversed(list(enumerate(prefix_ranks))):
            strides = (ranks[left] == ranks[right]) * (len(DIFFERENCE_COVER) << level)
            left, right = left + strides, right + strides
        lcp_lengths = (
            samples[left]
            - samples[order[:-1]]
            + self._compare(samples[left], samples[right])
        )
        self._least_shared = _build_sparse_table(lcp_lengths)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length for each pair of positions, capped at MODULUS - 1."""
        mismatches = self._windows[left] != self._windows[right]
        mismatches[:, -1] = True
        return mismatches.argmax(axis=1)

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // MODULUS * len(DIFFERENCE_COVER)
            + np.searchsorted(DIFFERENCE_COVER, positions % MODULUS)
        ]

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions."""
        shifts = (_COVER_START_BY_DIFFERENCE[(right - left) % MODULUS] - left) % MODULUS
        ranks = self._rank(left + shifts), self._rank(right + shifts)
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        sample_lcp = np.minimum(
            self._least_shared[level, low],
            self._least_shared[level, high - (1 << level)],
        )
        window_lcp = self._compare(left, right)
        return np.where(window_lcp < shifts, window_lcp, shifts + sample_lcp)
