"""Array views of text columns for Arrow-batched tasks.

A Spark task receives documents as Arrow string columns, whose bytes lie in one
buffer.  ``TextBlock`` finds words and hashes arbitrary byte spans of such a buffer
with array operations, so no Python object is made per word.  Long batches are cut
into blocks of whole documents (``text_blocks``), which bounds a task's memory by
the block size or the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_M = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_STEP = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOW = _powers(int(_M), _STEP)
_INV = pow(int(_M), -1, 2**64)
_INV_LOW = _powers(_INV, _STEP)
_HIGH, _INV_HIGH = pow(int(_M), _STEP, 2**64), pow(_INV, _STEP, 2**64)


class TextBlock:
    """Some whole documents: their bytes, and where each one starts."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.starts = starts  # n_docs + 1 offsets into data
        self._sums: np.ndarray | None = None

    @property
    def n_docs(self) -> int:
        return len(self.starts) - 1

    def words(self, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every run of bytes for which ``between`` (by default
        ASCII white space) is false."""
        inside = ~between[self.data]
        change = np.empty(len(inside) + 1, bool)
        change[0] = len(inside) > 0 and inside[0]
        change[-1] = len(inside) > 0 and inside[-1]
        np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
        # a document's first byte starts a word even when the one before ends in a word
        cut = self.starts[1:-1]
        cut = np.unique(cut[(cut > 0) & (cut < len(inside))])
        cut = cut[inside[cut] & inside[cut - 1]] if len(cut) else cut
        edges = np.flatnonzero(change)
        if len(cut):
            edges = np.sort(np.concatenate([edges, cut, cut]))
        first, last = edges[::2], edges[1::2]
        return first, last, np.searchsorted(self.starts, first, side="right") - 1

    def span_hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans; equal bytes hash alike anywhere, in any process."""
        if self._sums is None:
            n = len(self.data)
            high = _powers(_HIGH, n // _STEP + 1)
            terms = _SYMBOL[self.data]
            for k in range(0, n, _STEP):
                part = terms[k:k + _STEP]
                part *= _LOW[: len(part)]
                part *= high[k // _STEP]
            self._sums = np.empty(n + 1, np.uint64)
            self._sums[0] = 0
            np.cumsum(terms, out=self._sums[1:])
            self._inverse = _powers(_INV_HIGH, n // _STEP + 1)
        h = self._sums[last] - self._sums[first]
        h *= _INV_LOW[first % _STEP]
        h *= self._inverse[first // _STEP]
        return mix(h)


def text_blocks(column: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """(index of its first row, block) for a string column; null texts count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, side="right")) - 1)
        stop = min(stop, len(column))
        yield row, TextBlock(raw[at[row]: at[stop]], at[row: stop + 1] - at[row], lower)
        row = stop


def windows(values: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` neighbouring values of one document, and the index of its first value."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = values[:n].copy()
    for k in range(1, size):
        out *= _M
        out += values[k: n + k]
    whole = np.flatnonzero(docs[:n] == docs[size - 1:])
    return mix(out[whole]), whole
