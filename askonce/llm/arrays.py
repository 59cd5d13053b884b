"""NumPy views of Arrow text columns and vectorized hashing of byte spans."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and each position where any column differs from its previous value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs that begin at the flagged positions."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def reduce_per_run(
    ufunc: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run with ``ufunc`` and repeat the result at every position in the run."""
    starts, lengths = runs(is_run_start)
    return np.repeat(ufunc.reduceat(values, starts), lengths)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``target_bytes`` plus one extra row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        for start, count in zip(
            *runs(changes((np.cumsum(lengths) - lengths) // target_bytes))
        ):
            yield batch.slice(start, count)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def find_word_spans(
    in_word: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start and length of each run of word bytes, and the word count per row."""
    is_boundary = np.append(changes(in_word), True)
    is_boundary[row_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(in_word[boundaries[:-1]])
    starts = boundaries[word_indices]
    return (
        starts,
        boundaries[word_indices + 1] - starts,
        np.diff(np.searchsorted(starts, row_offsets)),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each span."""
    blocks = sliding_uint64(data)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    block_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_blocks(
        starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, np.cumsum(tail_counts) - tail_counts
    )
    return hashes


def distinct_per_row(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, with row indices. Sorts in place."""
    for row in np.split(values, np.cumsum(counts)[:-1]):
        row.sort()
    row_indices = np.repeat(np.arange(len(counts)), counts)
    is_new = changes(values, row_indices)
    return values[is_new], row_indices[is_new]


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_binary_array(lengths: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat bytes and per-row lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
