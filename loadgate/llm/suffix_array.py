"""A suffix array over word ids, with vectorized lookup of many suffixes of a probe text."""

from __future__ import annotations

import numpy as np

from loadgate.llm.words import expand_ranges


class SuffixArray:
    """Suffix array over ``text``, which holds positive ids with a 0 terminating each document.

    ``order`` holds the suffix start positions in lexicographic order. A probe is an array of ids to search
    for. It must end with a negative sentinel id, and also uses one at any position that must not match.
    """

    def __init__(self, text: np.ndarray):
        self.text = text
        self.order = _sort_suffixes(text)

    def maximal_matches(
        self, probe: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(probe position, text position, length)`` for each maximal match containing a probe window.

        Windows begin at ``starts``. A match spanning several windows is found twice: at its left-maximal and
        right-maximal windows. Left and right endpoints alternate along each diagonal, so sorting pairs them
        up, and the cost does not grow with the length of the match.
        """
        low, high = np.zeros_like(starts), np.full_like(starts, len(self.order))
        for depth in range(widths.max(initial=0)):
            active = np.flatnonzero((depth < widths) & (low < high))
            word_ids = probe[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, word_ids)
            high[active] = self._bisect(low[active], high[active], depth, word_ids + 1)
        starts, widths, low, high = (
            values[low < high] for values in (starts, widths, low, high)
        )

        endpoints = []
        for offsets in (np.full_like(widths, -1), widths):
            window_idx, positions = self._mismatching(
                low, high, offsets, probe[starts + offsets]
            )
            diagonal_order = np.lexsort((positions, positions - starts[window_idx]))
            endpoints.append((window_idx[diagonal_order], positions[diagonal_order]))
        (first_window, left_pos), (last_window, right_pos) = endpoints
        return (
            starts[first_window],
            left_pos,
            right_pos + widths[last_window] - left_pos,
        )

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, word_ids: np.ndarray
    ) -> np.ndarray:
        """Find the lower bound of ``word_ids`` at offset ``depth`` in suffix ranges that match up to that offset."""
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.text[self.order[middle] + depth] < word_ids[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low

    def _mismatching(
        self,
        low: np.ndarray,
        high: np.ndarray,
        offsets: np.ndarray,
        word_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(range index, text position)`` for each range's suffixes with no ``word_ids`` match at ``offsets``."""
        # Deduplicate lookups, since a repetitive probe produces many identical ones.
        (low, high, offsets, word_ids), inverse = np.unique(
            [low, high, offsets, word_ids], axis=1, return_inverse=True
        )
        lookup_idx, rank = expand_ranges(low, high)
        positions = self.order[rank]
        is_mismatch = self.text[positions + offsets[lookup_idx]] != word_ids[lookup_idx]
        result_bounds = np.searchsorted(
            lookup_idx[is_mismatch], np.arange(len(low) + 1)
        )
        range_idx, result_idx = expand_ranges(
            result_bounds[inverse], result_bounds[inverse + 1]
        )
        return range_idx, positions[is_mismatch][result_idx]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Larsson and Sadakane, 2007), re-sorting only tied suffixes in each pass."""
    size = len(text)
    order, tied = np.arange(size), np.arange(size)
    rank = np.append(text.astype(np.int64) + 1, 0)
    radix = max(size, rank.max()) + 1
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * radix + rank[np.minimum(suffixes + prefix_length, size)]
        sort_idx = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_idx]
        is_group_start = np.diff(keys[sort_idx], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return order
