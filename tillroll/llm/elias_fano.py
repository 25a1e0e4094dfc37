"""Elias-Fano lists: ascending numbers in little more than the space that their gaps need.

Each number is split. The low bits are packed side by side; the high part is
written in unary, one set bit per number, in a bit vector of at most about two bits
per number. The place of every ``STEP``-th set bit is kept, so one number is read
without decoding those before it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np

STEP = 512
_HEAD = struct.Struct("<QQQ")


class EliasFano:
    """``count`` numbers with ``width`` low bits each."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray) -> None:
        self.count, self.width, self.low, self.high, self.marks = count, width, low, high, marks

    @classmethod
    def of(cls, numbers: Iterable[int]) -> EliasFano:
        """Encode numbers from 0 to 2**63 - 1 that never fall."""
        values = np.asarray(numbers, np.uint64)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, width, np.packbits(low.ravel(), bitorder="little"), np.packbits(bits, bitorder="little"), ones[::STEP].astype(np.uint32))

    def _low(self, first: int, last: int) -> np.ndarray:
        begin = first * self.width
        bits = np.unpackbits(self.low[begin // 8:-(-last * self.width // 8)], bitorder="little")[begin % 8:]
        bits = bits[:(last - first) * self.width].reshape(last - first, self.width)
        return (bits.astype(np.uint64) << np.arange(self.width, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def values(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        return ((ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.width)) + self._low(0, self.count)

    def select(self, i: int) -> int:
        """Number ``i``, from the last kept place before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        begin = int(self.marks[i // STEP])
        end = int(self.marks[i // STEP + 1]) if i // STEP + 1 < len(self.marks) else 8 * len(self.high)
        bits = np.unpackbits(self.high[begin // 8:end // 8 + 1], bitorder="little")
        bits[:begin % 8] = 0
        one = begin // 8 * 8 + int(np.flatnonzero(bits)[i % STEP])
        return (one - i << self.width) + int(self._low(i, i + 1)[0])

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.count, self.width, len(self.high)) + self.low.tobytes() + self.high.tobytes() + self.marks.astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview, at: int = 0) -> tuple[EliasFano, int]:
        """The list that starts at byte ``at``, and the byte after it."""
        count, width, high = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        parts = []
        for kind, n in ((np.uint8, -(-count * width // 8)), (np.uint8, high), (np.dtype("<u4"), -(-count // STEP))):
            parts.append(np.frombuffer(data, kind, n, at))
            at += parts[-1].nbytes
        return cls(count, width, *parts), at
