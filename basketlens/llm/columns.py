"""Whole text columns as byte arrays, and hashes of any stretch of them.

Text operators that need more than Spark's string functions receive Arrow
batches and work on all rows of a batch at once: the column's bytes lie in one
array, and ``offsets`` says where each row's text begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at once; a longer text is still taken whole.
SLICE_BYTES = 2 << 20

#: Byte values with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Byte values that belong to words: all but white space.
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def spans_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of True; no run crosses rows."""
    n = len(inside)
    if not n:
        return (np.zeros(0, np.int64),) * 3
    fresh = np.zeros(n + 1, bool)
    fresh[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | fresh[1:n]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | fresh[1:n]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class StretchHash:
    """64-bit hashes of any stretch of a byte array, from one running sum.

    Byte b at position i adds code[b] * base**i modulo 2**64; dividing a
    stretch's sum by base**start makes equal stretches equal wherever they lie.
    """

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        self.code = draw.integers(1, 2**63, 256, dtype=np.uint64)
        self.base = int(draw.integers(2**62, 2**63)) * 2 + 1
        self.power = self.inverse = np.ones(0, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.power) < n:
            n = max(n, min(2 * len(self.power), SLICE_BYTES + 2))
            for name, base in (("power", self.base), ("inverse", pow(self.base, -1, 2**64))):
                x = np.full(n, base % 2**64, np.uint64)
                x[0] = 1
                setattr(self, name, np.cumprod(x, dtype=np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        self._powers(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.code[data] * self.power[:len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.inverse[start])


def free_name(names: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name."""
    while wanted.lower() in {n.lower() for n in names}:
        wanted += "_"
    return wanted
