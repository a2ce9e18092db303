"""Vectorised handling of text columns inside Arrow tasks.

A batch of texts is one UTF-8 byte buffer with row offsets; words and chunks are spans of
that buffer.  Spans are identified by a 64-bit hash, so work on repeated words (encoding
them, counting them) is done once per distinct span instead of once per occurrence.
Everything works on slices of bounded size, whatever the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def row_slices(batches: Iterator[pa.RecordBatch], column: str,
               limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``limit`` bytes of ``column``.

    A single longer text forms a slice of its own; no text is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the row offsets into them; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def codepoints(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes to code points, with row offsets counted in code points."""
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    decoded = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return decoded, starts[offsets]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(16, int(n).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        inverse = pow(_MULTIPLIER, -1, 2**64)
        made = []
        for factor in (_MULTIPLIER, inverse):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            made.append(np.cumprod(row, dtype=np.uint64))
        _POWERS[size] = (made[0], made[1])
    return _POWERS[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal contents wherever they lie."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_VALUES[data], power[: len(data)], out=total[1:])
    np.cumsum(total, out=total)
    sums = (total[ends] - total[starts]) * inverse[starts]
    return mix(sums + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space), and words before each row."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    follows = np.zeros(len(data) + 1, bool)
    follows[1:] = inside[:-1]
    follows[offsets] = False          # a word never runs on into the next text
    starts = np.flatnonzero(inside & ~follows)
    final = np.zeros(len(data) + 1, bool)
    final[1:] = inside[:-1]
    stops = ~inside
    stops[offsets] = True
    ends = np.flatnonzero(final & stops)
    return starts, ends, np.searchsorted(starts, offsets)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the given spans, span after span."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, the position of one occurrence of each, and each value's index."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    index = np.empty(len(hashes), np.int64)
    index[order] = np.cumsum(fresh) - 1
    return ranked[fresh], order[fresh], index


class SpanCache:
    """Remembers a small array of numbers for each span hash, up to ``limit`` spans.

    When full it starts afresh; results never depend on what is remembered.
    """

    def __init__(self, limit: int = 800_000):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.uint32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Mask of the sorted distinct ``keys`` that are not remembered."""
        if len(self.keys) > self.limit:
            self.clear()
        if not len(self.keys):
            return np.ones(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] != keys

    def add(self, keys: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> None:
        starts = len(self.values) + np.cumsum(lengths) - lengths
        merged = np.concatenate([self.keys, keys])
        order = np.argsort(merged, kind="stable")
        self.keys = merged[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.values = np.concatenate([self.values, values])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths, within ``values``, of remembered keys."""
        at = np.searchsorted(self.keys, keys)
        return self.starts[at], self.lengths[at]
