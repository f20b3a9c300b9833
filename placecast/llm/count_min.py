"""A distributed count-min sketch. It grows with its input, so it is never collected or broadcast in full.

The input is partitioned into blocks and the sketch into stripes. Each block builds a partial sketch and emits its
non-zero counters by stripe. Each stripe sums the counters from all blocks and returns flags to each block marking
those that total two or more. An item's estimate is the minimum of its counters, so duplicates are never missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from placecast.llm import ragged

STRIPE_COUNTERS_DDL = "block bigint, stripe bigint, counters binary"
REPEAT_FLAGS_DDL = "block bigint, stripe bigint, repeated binary"


@dataclass(frozen=True)
class StripedCountMinSketch:
    """A sketch of ``depth`` rows by ``width`` counters, flattened and partitioned into stripes of ``stripe_width``.

    Per-block counters saturate at two, which is enough to distinguish unique items from duplicates.
    """

    depth: int
    width: int
    stripe_width: int

    def pieces(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Sketch one block's 64-bit item hashes, returning a ``STRIPE_COUNTERS_DDL`` row per non-empty stripe.

        Each counter is encoded as twice the delta from the previous counter's index, plus one if it is saturated.
        """
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        stripes, bounds = self._stripes(cells)
        deltas = np.diff(cells, prepend=0)
        deltas[bounds[:-1]] = cells[bounds[:-1]] % self.stripe_width
        data, offsets = _encode_varints(2 * deltas + (counts > 1))
        counters = ragged.to_binary_array(data, offsets[bounds])
        return pa.table(
            {
                "block": np.full(len(stripes), block_id),
                "stripe": stripes,
                "counters": counters,
            }
        )

    def merge(self, partial_sketches: pa.Table) -> pa.Table:
        """Sum one stripe's partial sketches and return a ``REPEAT_FLAGS_DDL`` row for each, with a bit per counter."""
        values, bounds = _decode_varints(
            *ragged.from_binary_array(partial_sketches["counters"])
        )
        prefix_sums = ragged.lengths_to_bounds(values >> 1)
        cells = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
        counters = np.zeros(self.stripe_width, np.uint32)
        np.add.at(counters, cells, (1 + (values & 1)).astype(np.uint32))

        bit_positions, byte_bounds = _bit_positions(bounds)
        bits = np.zeros(8 * byte_bounds[-1], bool)
        bits[bit_positions] = counters[cells] > 1
        bitmaps = ragged.to_binary_array(np.packbits(bits), byte_bounds)
        return pa.table(
            {
                "block": partial_sketches["block"],
                "stripe": partial_sketches["stripe"],
                "repeated": bitmaps,
            }
        )

    def may_repeat(self, hashes: np.ndarray, repeat_flags: pa.Table) -> np.ndarray:
        """Flag a block's items whose estimated count is at least two, given the block's ``REPEAT_FLAGS_DDL`` rows."""
        cells, inverse_indices = np.unique(self._cells(hashes), return_inverse=True)
        bits = np.unpackbits(
            ragged.from_binary_array(repeat_flags.sort_by("stripe")["repeated"])[0]
        ).view(bool)
        is_repeated = bits[_bit_positions(self._stripes(cells)[1])[0]]
        return is_repeated[inverse_indices].reshape(self.depth, -1).all(axis=0)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        cells_by_row = [
            ragged.mix64(hashes, seed=row) % self.width + row * self.width
            for row in range(self.depth)
        ]
        return np.concatenate(cells_by_row).view(np.int64)

    def _stripes(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group sorted cell indices by stripe and return the stripe ids and group bounds."""
        stripes = cells // self.stripe_width
        starts = np.flatnonzero(np.diff(stripes, prepend=-1))
        return stripes[starts], np.append(starts, len(cells))


def _bit_positions(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's bit position and each sequence's byte bounds, with every sequence byte-aligned."""
    lengths = np.diff(bounds)
    byte_bounds = ragged.lengths_to_bounds((lengths + 7) // 8)
    return ragged.concat_ranges(8 * byte_bounds[:-1], lengths), byte_bounds


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as little-endian base-128 varints and return the bytes and per-value bounds.

    The high bit marks the last byte of each value.
    """
    byte_lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << shift
    bounds = ragged.lengths_to_bounds(byte_lengths)
    data = np.empty(bounds[-1], np.uint8)
    write_offsets = bounds[:-1]
    while len(values):
        data[write_offsets] = values & 127
        remaining_indices = np.flatnonzero(values > 127)
        values = values[remaining_indices] >> 7
        write_offsets = write_offsets[remaining_indices] + 1
    data[bounds[1:] - 1] |= 128
    return data, bounds


def _decode_varints(
    data: np.ndarray, byte_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode sequences written by ``_encode_varints`` and return the values and each sequence's bounds in them."""
    last_byte_offsets = np.flatnonzero(data > 127)
    byte_lengths = np.diff(last_byte_offsets, prepend=-1).astype(np.uint8)
    values = (data[last_byte_offsets] & 127).astype(np.int64)
    for offset_from_end in range(1, int(byte_lengths.max(initial=0))):
        remaining_indices = np.flatnonzero(byte_lengths > offset_from_end)
        values[remaining_indices] = (
            values[remaining_indices] << 7
            | data[last_byte_offsets[remaining_indices] - offset_from_end]
        )
    return values, np.searchsorted(last_byte_offsets, byte_bounds)
