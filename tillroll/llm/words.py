"""Words of Arrow text columns, located and hashed in whole-array steps.

The text operators of this package read each document's bytes once, as Arrow
hands them over, and work on arrays of word positions and 64-bit word hashes.
Memory stays bounded because callers cut every record batch with ``slices``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_CHUNK = 1 << 18
_ODD = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(_CHUNK + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_ODD), _powers(pow(_ODD, -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RAW = ~_SPACE
# Normalised words: ASCII letters and digits, and every byte of other letters.
_PLAIN = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be compared or masked."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of some texts: byte ranges ``begin``/``end`` in ``data``, and the first word of each text."""

    def __init__(self, texts: pa.Array, plain: bool = False) -> None:
        """Split at white space (0x20, 0x09-0x0D); ``plain`` also ignores case and ASCII punctuation."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if plain:
            texts = pc.utf8_lower(texts)
        _, at, data = texts.buffers()
        at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
        self.text_at = at - at[0]
        inside = (_PLAIN if plain else _RAW)[self.data]
        cuts = self.text_at[(self.text_at > 0) & (self.text_at < len(inside))]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[cuts], after[cuts - 1] = False, False
        self.begin = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.begin, self.text_at)

    def __len__(self) -> int:
        return len(self.begin)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word: a polynomial of its bytes from prefix sums, chunk by chunk."""
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(self):
            low = self.begin[i]
            j = int(np.searchsorted(self.end, low + _CHUNK, "right"))
            if j <= i:  # one word longer than a chunk
                word = self.data[low:self.end[i]].tobytes()
                out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                i += 1
                continue
            part = self.data[low:self.end[j - 1]].astype(np.uint64) + np.uint64(1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _UP[:len(part)], out=sums[1:])
            b, e = self.begin[i:j] - low, self.end[i:j] - low
            out[i:j] = (sums[e] - sums[b]) * _DOWN[b]
            i = j
        return mix(out)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words inside one text."""
        if len(self) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(np.arange(len(self)) + n <= np.repeat(self.first[1:], self.counts))
        return at, sequence_hashes(self.hashes, n)[at]


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive hashes, order included."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i:len(hashes) - n + 1 + i]
    return mix(out)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        i = 0
        while i < batch.num_rows:
            base = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
            yield batch.slice(i, j - i)
            i = j
