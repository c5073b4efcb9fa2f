"""Executor-side helpers for ragged NumPy arrays and size-bounded Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2 << 20

_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows whose ``text`` size may exceed ``chunk_bytes`` by under one row."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, stop in pairwise(find_run_offsets(row_offsets // chunk_bytes)):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's raw bytes into a binary column, which Spark moves without decoding."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets; nulls become empty segments."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    # Concatenating copies a sliced array into its own buffer.
    segments = pa.concat_arrays([combined.cast(pa.large_binary()).fill_null(b"")])
    offsets = (
        lengths_to_offsets(pc.binary_length(segments).to_numpy())
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(segments.buffers()[2], dtype, offsets[-1]), offsets


def pack_small(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``pack``, but use zigzag varint encoding for 64-bit integers mostly near zero."""
    remaining = ((values << 1) ^ (values >> 63)).view(np.uint64)
    starts = lengths_to_offsets(1 + np.searchsorted(_VARINT_LIMITS, remaining, "right"))
    encoded = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining > 127
        encoded[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return pack(encoded, starts[offsets])


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``pack_small`` into its original values and offsets."""
    encoded, byte_offsets = unpack_binary(column, np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(encoded < 128) + 1])
    values = (encoded[starts[:-1]] & 127).astype(np.uint64)
    lengths = np.diff(starts)
    for byte_index in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > byte_index)
        values[pending] |= (encoded[starts[pending] + byte_index] & 127).astype(
            np.uint64
        ) << 7 * byte_index
    signed = (values >> 1).view(np.int64) ^ -(values & 1).view(np.int64)
    return signed, np.searchsorted(starts, byte_offsets)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
