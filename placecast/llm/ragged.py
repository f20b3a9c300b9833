"""Ragged arrays: variable-length sequences stored as a flat array of values and their offsets (``bounds``).

Sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``. This matches Arrow's list layout and allows vectorized
NumPy operations across many documents.
"""

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds, i.e. their prefix sums starting at 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each sequence, or 0 for an empty sequence."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return totals


def window_counts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Count the sliding windows of length ``size`` in each sequence."""
    return np.maximum(np.diff(bounds) - size + 1, 0)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Return the start offset of every sliding window of length ``size`` that fits within one sequence."""
    return concat_ranges(bounds[:-1], window_counts(bounds, size))


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Combine the ``size`` hashes at each offset in ``starts`` into one order-sensitive 64-bit hash."""
    window_count = max(len(hashes) - size + 1, 0)
    combined = hashes[:window_count].copy()
    for offset in range(1, size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + window_count]
    return mix64(combined[starts])


def mix64(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective 64-bit mix in which each output bit depends on every input bit and on ``seed``."""
    mixed = hashes + np.uint64(seed * int(_GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert the sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Convert byte sequences to an Arrow binary array."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow column, which must not contain nulls."""
    values = column.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
