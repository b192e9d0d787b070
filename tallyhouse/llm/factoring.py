"""Relative Lempel-Ziv factorization of short word blocks, with all blocks as the reference (Kuruppu et al., 2010)."""

import numpy as np

from tallyhouse.llm.words import Words


def find_duplicate_runs(
    blocks: Words, match_lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop word positions of runs covered by repeats of at least ``window_size`` words.

    Each block is parsed greedily into factors, the longest runs that also start at another position. A factor of at
    least ``window_size`` words is a duplicate. The parse can also split a duplicate, so windows that cross a factor
    boundary are checked as well.
    """
    starts = greedy_factorize(blocks, match_lengths)
    ends = np.append(starts[1:], len(blocks))
    is_long = match_lengths[starts] >= window_size

    window_starts = blocks.runs(window_size)
    spanning = window_starts[
        window_starts + window_size
        > ends[np.searchsorted(starts, window_starts, "right") - 1]
    ]
    spanning = spanning[match_lengths[spanning] >= window_size]
    return blocks.merge_runs(
        np.append(starts[is_long], spanning),
        np.append(ends[is_long], spanning + window_size),
    )


def greedy_factorize(blocks: Words, match_lengths: np.ndarray) -> np.ndarray:
    """Return the start position of each factor. A word that occurs only once forms its own factor."""
    is_factor_start = np.zeros(len(blocks), bool)
    cursors = blocks.bounds[:-1]
    stops = blocks.bounds[1:]
    while (is_active := cursors < stops).any():
        cursors = cursors[is_active]
        stops = stops[is_active]
        is_factor_start[cursors] = True
        cursors = cursors + np.maximum(match_lengths[cursors], 1)
    return np.flatnonzero(is_factor_start)


def longest_match_lengths(blocks: Words) -> np.ndarray:
    """Return the length of the longest repeated run starting at each word, without crossing block boundaries.

    A suffix's longest match is with one of its neighbours in the suffix array, which is built by prefix doubling.
    """
    size = len(blocks) + len(blocks.counts)
    positions = np.arange(len(blocks)) + blocks.owners
    # End each block with a unique sentinel so that matches stop at block boundaries.
    symbols = np.arange(size, 2 * size)
    symbols[positions] = np.unique(blocks.hashes, return_inverse=True)[1]

    rank_levels = [symbols]
    for power in range(int(blocks.counts.max()).bit_length()):
        next_ranks = np.zeros(size, np.int64)
        next_ranks[: size - (1 << power)] = rank_levels[-1][1 << power :]
        rank_levels.append(
            np.unique(rank_levels[-1] * 2 * size + next_ranks, return_inverse=True)[1]
        )

    suffix_array = np.argsort(rank_levels[-1])
    lcp = np.zeros(size - 1, np.int64)
    for power, ranks in reversed(list(enumerate(rank_levels))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) << power
    match_lengths = np.empty(size, np.int64)
    match_lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return match_lengths[positions]
