"""Per-shard suffix arrays in NumPy, sorted only up to the required match length."""

import numpy as np

from askonce.llm.arrays import changes, sliding_uint64, runs

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_SHARD_BYTES = (1 << _BITS) - 1

_FIRST_BYTES = 4
_STEPS_PER_LANE = 32


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes, breaking ties by position.

    Uses prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting"): a suffix's rank is the
    last position of its group, each pass sorts a group by the ranks further along in the text, and
    singleton groups are skipped in later passes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    sorted_depth = min(_FIRST_BYTES, depth)
    symbols = np.append(data.astype(np.int64) + 1, np.zeros(sorted_depth, np.int64))
    keys = np.zeros(size, np.int64)
    for step in range(sorted_depth):
        keys = keys << 9 | symbols[step : step + size]

    suffix_array = np.arange(size)
    ranks = np.zeros(size + depth, np.int32)
    unsorted_idx = np.arange(size)
    suffixes = np.arange(size)
    while len(unsorted_idx):
        keys = np.sort(keys << _BITS | suffixes)
        suffix_array[unsorted_idx] = suffixes = keys & MAX_SHARD_BYTES
        if sorted_depth == depth:
            break
        starts, lengths = runs(changes(keys >> _BITS))
        ranks[suffixes] = group_ranks = np.repeat(
            unsorted_idx[starts + lengths - 1] + 1, lengths
        )
        is_tied = np.repeat(lengths > 1, lengths)
        unsorted_idx = unsorted_idx[is_tied]
        suffixes = suffixes[is_tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = group_ranks[is_tied] << _BITS | ranks[suffixes + step]
        sorted_depth = sorted_depth + step
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, capped at ``depth``.

    As in Kasai et al., suffixes are processed in text order, starting from the previous match length
    minus one. The text is split into lanes that advance in lockstep for vectorization.
    """
    size = len(data)
    packed_bytes = sliding_uint64(data, depth + 1).copy()
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array[:-1])[:size]
    lcp = np.zeros(size, np.int64)
    for step in range(_STEPS_PER_LANE):
        positions = np.arange(step, size, _STEPS_PER_LANE)
        prev_positions = predecessors[positions]
        limit = np.minimum(depth, size - np.maximum(positions, prev_positions))
        match_lengths = np.zeros(len(positions), np.int64)
        if step:
            # A match that reaches the sort depth is reusable only if the predecessor also advances
            # by one position.
            can_reuse = (lcp[positions - 1] < depth) | (
                predecessors[positions - 1] + 1 == prev_positions
            )
            match_lengths = np.maximum(lcp[positions - 1] - 1, 0) * can_reuse
        lanes = np.flatnonzero(match_lengths < limit)
        while len(lanes):
            diff_bits = (
                packed_bytes[positions[lanes] + match_lengths[lanes]]
                ^ packed_bytes[prev_positions[lanes] + match_lengths[lanes]]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            match_lengths[lanes] += equal_bytes
            lanes = lanes[(equal_bytes == 8) & (match_lengths[lanes] < limit[lanes])]
        lcp[positions] = np.minimum(match_lengths, limit)
    return lcp[suffix_array]


def merge_sorted_runs(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``, merging its presorted runs by binary search."""
    sorted_runs = np.split(
        np.arange(len(keys)), np.flatnonzero(keys[1:] < keys[:-1]) + 1
    )
    while len(sorted_runs) > 1:
        merged = [
            np.insert(left, np.searchsorted(keys.take(left), keys.take(right)), right)
            for left, right in zip(sorted_runs[::2], sorted_runs[1::2])
        ]
        sorted_runs = merged + sorted_runs[2 * len(merged) :]
    return sorted_runs[0]
