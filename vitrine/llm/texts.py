"""Batches of texts as byte arrays, and their words, lines and hashes, in numpy.

The text operators of this package read an Arrow string column without making a
Python string of each value: a batch is one ``uint8`` array with a start and an
end per row, and words and lines are further pairs of offsets into it.  A word
is a longest run of characters other than space and the ASCII controls 9 to 13;
such bytes never occur inside a multi-byte UTF-8 character, so splitting bytes
and splitting characters agree.

Words, lines and word sequences are compared by 64-bit hashes that depend only
on their content, never on the process, the batch or the position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 19


def between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Which bytes are ``low`` to ``high``, both included."""
    return (data - np.uint8(low)) <= np.uint8(high - low)


def is_white(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or one of the controls 9 to 13."""
    return (data == 32) | between(data, 9, 13)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return data + (between(data, 65, 90).view(np.uint8) << np.uint8(5))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


@dataclass
class Texts:
    """Texts ``data[start[i]:end[i]]``; a null text is an empty one."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        return np.fromiter((np.count_nonzero(flags[a:b]) for a, b in
                            zip(self.start.tolist(), self.end.tolist(), strict=True)),
                           np.int64, len(self))

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def from_arrow(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow string column, without copying them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0 or offsets is None:
        zero = np.zeros(n, np.int64)
        return Texts(np.zeros(0, np.uint8), zero, zero)
    at = np.frombuffer(offsets, kind, n + 1, column.offset * kind().itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start, end = at[:-1].copy(), at[1:].copy()
    if column.null_count:
        missing = ~np.asarray(column.is_valid())
        end[missing] = start[missing]
    return Texts(raw, start, end)


def slices(texts: Texts, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Runs of rows ``[a, b)`` of at most ``limit`` bytes, re-based to their own bytes."""
    a, n = 0, len(texts)
    while a < n:
        b = max(a + 1, int(np.searchsorted(texts.end, texts.start[a] + limit, "right")))
        low, high = int(texts.start[a]), int(texts.end[b - 1])
        yield a, b, Texts(texts.data[low:high], texts.start[a:b] - low, texts.end[a:b] - low)
        a = b


@dataclass
class Spans:
    """Parts ``data[start[j]:end[j]]`` of texts; part j belongs to text ``row[j]``.

    ``first[i]:first[i + 1]`` are the parts of text i.
    """

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def runs(texts: Texts, inside: np.ndarray) -> Spans:
    """The longest runs of ``inside`` bytes that stay within one text."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = texts.end > texts.start
    edge = texts.start[filled]
    opens[edge] = inside[edge]
    edge = texts.end[filled] - 1
    closes[edge] = inside[edge]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.append(np.searchsorted(start, texts.start), len(start))
    return Spans(start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def words(texts: Texts) -> Spans:
    return runs(texts, ~is_white(texts.data))


def lines(texts: Texts) -> Spans:
    """The lines between line feeds, empty ones included; an empty text has one empty line."""
    feeds = np.flatnonzero(texts.data == 10)
    low, high = np.searchsorted(feeds, texts.start), np.searchsorted(feeds, texts.end)
    counts = high - low + 1
    first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    start, end = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    inner = np.ones(first[-1], bool)
    inner[first[:-1]] = False
    start[inner], start[first[:-1]] = feeds[ranges(low, high)] + 1, texts.start
    inner = np.ones(first[-1], bool)
    inner[first[1:] - 1] = False
    end[inner], end[first[1:] - 1] = feeds[ranges(low, high)], texts.end
    return Spans(start, end, np.repeat(np.arange(len(texts)), counts), first)


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """``low[0] .. high[0] - 1, low[1] .. high[1] - 1, ...``."""
    counts = high - low
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(low - before, counts)


class SpanHashes:
    """64-bit hashes of any parts of an array, each of its content and length alone."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)),
                  out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = powers(_INVERSE, len(self.total))[start]
        return mix((self.total[end] - self.total[start]) * shift
                   + (end - start).astype(np.uint64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray,
               lower: bool = False) -> np.ndarray:
    """The hashes of parts of ``data``, with A-Z as a-z if ``lower``."""
    return SpanHashes(lower_case(data) if lower else data).of(start, end)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` hashes in a row; element i covers i .. i + width - 1."""
    n = max(0, len(hashes) - width + 1)
    value = np.zeros(n, np.uint64)
    for k in range(width):
        value = value * np.uint64(_BASE) + hashes[k:k + n]
    return mix(value)


def shingle_sets(texts: Texts, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its lower-cased ``width``-word shingles.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    found = words(texts)
    hashes = hash_spans(texts.data, found.start, found.end, lower=True)
    windows = hash_windows(hashes, width)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(windows[a:b - width + 1]))
        elif b > a:
            out.append(mix(hash_windows(hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
