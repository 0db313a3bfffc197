"""Vectorised word access for Arrow text columns.

Words are maximal runs of bytes other than space and \\t \\n \\v \\f \\r. Texts are
worked on in chunks of a few megabytes, so temporary arrays stay small however
large an Arrow batch or a single partition is; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
#: Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            factors = np.full(size, b, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers[base] = tuple(tables)
    up, down = _powers[base]
    return up[:n], down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def window_hashes(values: np.ndarray, width: int, base: int = WORD_BASE) -> np.ndarray:
    """Hash of each run of `width` neighbouring values; there are len(values) - width + 1."""
    n = len(values)
    if n < width:
        return np.empty(0, np.uint64)
    up, down = _power_tables(base, n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up, dtype=np.uint64)])
    return mix((sums[width:] - sums[: n - width + 1]) * down[: n - width + 1])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end."""
    up, down = _power_tables(BYTE_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class TextChunk:
    """Neighbouring rows of a batch with the words of their texts.

    `first[d]` is the index of row d's first word and `first[d + 1]` the end of its
    words; a null text has none.
    """

    def __init__(self, batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, lower: bool):
        self.batch = batch
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        self.data, self.offsets = data, offsets
        inside = (data != 32) & ((data < 9) | (data > 13))
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        heads = offsets[:-1][np.diff(offsets) > 0]
        start[heads] = inside[heads]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | start[1:]
        self.starts = np.flatnonzero(start)
        self.ends = np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.batch)), self.n_words)

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """Sum per row of a number for each byte."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return np.diff(sums[self.offsets])

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", lower: bool = False) -> Iterator[TextChunk]:
    """Cut batches into chunks of about CHUNK_BYTES of text; lower: fold A-Z."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        row = 0
        while row < len(texts):
            to = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
            to = min(max(to, row + 1), len(texts))
            yield TextChunk(
                batch.slice(row, to - row), data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row], lower
            )
            row = to


def packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A list column holding consecutive runs of `values`."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
