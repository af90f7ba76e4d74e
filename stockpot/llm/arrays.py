"""NumPy and Arrow array utilities shared by the operators' executor-side code."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totaling at most ``max_size``. An oversized item gets its own slice."""
    boundaries, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(boundaries, boundaries[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    boundaries = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=boundaries[1:])
    return boundaries


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    boundaries = offsets(lengths)
    return np.arange(boundaries[-1]) + np.repeat(starts - boundaries[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def run_slices(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of equal integers."""
    for start, length in zip(*find_runs(values)):
        yield int(values[start]), slice(start, start + length)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data``, with ``lengths`` giving each value's element count."""
    byte_offsets = pa.array(offsets(lengths) * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    )


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns into a block that is much cheaper to shuffle than rows.

    Each column is split into byte planes for compression, and all-zero high-order planes are omitted.
    """
    columns = [np.ascontiguousarray(column, "<i8") for column in columns]
    widths = [
        (int(column.view("<u8").max(initial=0)).bit_length() + 7) // 8
        for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(columns[0])
    )
    chunks = [len(columns[0]).to_bytes(4, "little"), bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            chunks.append(
                compressor.compress(
                    np.ascontiguousarray(column.view(np.uint8)[byte_index::8])
                )
            )
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(block: bytes) -> np.ndarray:
    """Decompress a block from ``pack_columns`` into an int64 matrix with one row per packed column."""
    length = int.from_bytes(block[:4], "little")
    widths = list(block[5 : 5 + block[4]])
    planes = np.frombuffer(
        zstandard.decompress(block[5 + len(widths) :]), np.uint8
    ).reshape(sum(widths), length)
    columns = np.zeros((len(widths), length), "<i8")
    for column, (start, stop) in zip(columns, pairwise(offsets(widths))):
        for byte_index, plane in enumerate(planes[start:stop]):
            column.view(np.uint8)[byte_index::8] = plane
    return columns
