"""Arrow string columns as flat NumPy buffers, cut into blocks of bounded size.

Operators that work on bytes look at a whole block of texts with a few vector
operations instead of at one text at a time. A text is never split: one longer than
the block size forms a block alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20


@dataclass
class TextBlock:
    """Rows ``first`` to ``last`` (exclusive) of a batch. Text ``i`` of the block is
    ``data[starts[i]:starts[i + 1]]``, UTF-8."""

    first: int
    last: int
    starts: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def texts(self) -> Iterator[bytes]:
        whole = self.data.tobytes()
        ends = self.starts.tolist()
        for a, b in zip(ends, ends[1:]):
            yield whole[a:b]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow string column, a null counting as the empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, last, bounds[first : last + 1] - bounds[first], data[bounds[first] : bounds[last]])
        first = last


def powers(base: int, count: int) -> np.ndarray:
    """base^0 .. base^(count-1) modulo 2^64."""
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


class SegmentHash:
    """Hashes of any byte ranges of a buffer, from one running polynomial sum.

    Equal byte strings have equal hashes wherever they stand in whichever buffer. The
    polynomial is taken modulo 2^64 and then mixed, so that all bits are usable.
    """

    BASE = 0x9E3779B97F4A7C15 | 1
    INVERSE = pow(BASE, -1, 1 << 64)
    _up = powers(BASE, 1)
    _down = powers(INVERSE, 1)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(SegmentHash._up) < n + 1:
            SegmentHash._up = powers(self.BASE, max(n + 1, BLOCK_BYTES + 1))
            SegmentHash._down = powers(self.INVERSE, max(n + 1, BLOCK_BYTES + 1))
        self.sums = np.zeros(n + 1, np.uint64)
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= SegmentHash._up[:n]
        np.cumsum(terms, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed(self.from_starts(starts)(ends))

    def from_starts(self, starts: np.ndarray) -> Callable[..., np.ndarray]:
        """A function of ends that gives the hashes before mixing, for use with many ends.
        Its second argument selects some of the starts."""
        before, scale = self.sums[starts], SegmentHash._down[starts] * np.uint64(self.BASE)
        return lambda ends, some=slice(None): (self.sums[ends] - before[some]) * scale[some]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values."""
    h = values ^ (values >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h
