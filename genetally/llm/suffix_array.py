"""Suffix array and longest-common-prefix (LCP) array construction by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from genetally.llm.ragged import run_start_mask


def build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next one in sorted order.

    The last symbol must be a unique sentinel. Each doubling step sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied_positions = np.arange(size)
    rank, keys = np.zeros(size, np.int32), symbols
    ranks_by_level = []
    while True:
        sort_order = np.argsort(keys)
        suffix_array[tied_positions] = suffixes = suffix_array[tied_positions][
            sort_order
        ]
        is_group_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied_positions, 0)
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        if not still_tied.any():
            return suffix_array, _common_prefix_lengths(
                suffix_array[:-1], suffix_array[1:], ranks_by_level
            )
        tied_positions = tied_positions[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            rank[suffixes].astype(np.int64) * size
            + rank[suffixes + 2 ** len(ranks_by_level)]
        )
        ranks_by_level.append(rank.copy())


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks_by_level: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP length of each suffix pair, one bit per level.

    Two suffixes have equal ranks at level `k` if their first `2**k` symbols match.
    """
    pairs_by_level, pairs = [], np.arange(len(left))
    for rank in ranks_by_level:
        pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
        pairs_by_level.append(pairs)
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks_by_level))):
        rank = ranks_by_level[level]
        pairs = pairs_by_level[level]
        lcp[pairs] += (
            rank[left[pairs] + lcp[pairs]] == rank[right[pairs] + lcp[pairs]]
        ) * 2**level
    return lcp


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of repeats of at least `min_length` not contained in a longer repeat.

    The length of the longest repeat starting at a suffix is the value of its deepest enclosing LCP interval,
    which is the larger of its two LCP entries. Both offset arrays are strictly increasing.
    """
    suffix_array, lcp = build_suffix_and_lcp_arrays(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    starts = np.flatnonzero(
        (repeat_lengths >= min_length)
        & (repeat_lengths >= np.append(0, repeat_lengths[:-1]))
    )
    return starts, starts + repeat_lengths[starts]
