"""Find substrings shared by multiple token streams using a suffix array."""

from typing import NamedTuple

import numpy as np

from wirekind.llm.arrays import lengths_to_offsets, run_offsets, segment_ids


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of non-negative ``tokens`` by their first ``depth`` tokens, using prefix doubling.

    Return the suffix start positions, with ties in ascending order, and the offsets of the intervals of suffixes
    that share the same prefix of that length.
    """
    ranks, width = tokens.astype(np.int64) + 1, 1
    while True:
        # Pack as many ranks as fit into each sort key, so the sorted prefix length at least doubles per iteration.
        rank_bits = int(ranks.max(initial=1)).bit_length()
        next_width = min(depth, width * (63 // rank_bits))
        keys = ranks.copy()
        for start in range(width, next_width, width):
            shifted_ranks = ranks[min(start, next_width - width) :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        suffixes, width = np.argsort(keys), next_width
        intervals = run_offsets(keys[suffixes])
        interval_ids = segment_ids(intervals).astype(np.int64)
        if width == depth:
            return np.sort(interval_ids << 32 | suffixes) & 0xFFFFFFFF, intervals
        ranks[suffixes] = interval_ids + 1


class SubstringIndex(NamedTuple):
    """Distinct fixed-length substrings as intervals of ``suffixes``, with the number of ``streams`` containing each."""

    suffixes: np.ndarray
    intervals: np.ndarray
    streams: np.ndarray


def build_substring_index(
    tokens: np.ndarray, offsets: np.ndarray, count_mask: np.ndarray, length: int
) -> SubstringIndex:
    """Index the substrings of the streams delimited by ``offsets``, counting only the streams in ``count_mask``.

    Each stream counts at most once per substring. Its last token is an end marker and is excluded from all substrings.
    Longer repeats are covered by their substrings of this ``length``, so suffixes are only sorted to that depth.
    """
    stream_ids = segment_ids(offsets)
    remaining = offsets[1:][stream_ids] - np.arange(len(tokens))
    suffixes, intervals = build_suffix_array(
        np.where(remaining > 1, tokens + 1, 0), length
    )
    is_long_enough = remaining[suffixes] > length
    suffixes = suffixes[is_long_enough]
    intervals = lengths_to_offsets(np.diff(intervals)[is_long_enough[intervals[:-1]]])
    # Positions are sorted within an interval, so suffixes from the same stream are adjacent.
    stream_ids = stream_ids[suffixes]
    is_new_stream = np.diff(stream_ids, prepend=-1) != 0
    is_new_stream[intervals[:-1]] = True
    return SubstringIndex(
        suffixes,
        intervals,
        np.diff(lengths_to_offsets(is_new_stream & count_mask[stream_ids])[intervals]),
    )
