"""Tries of n-grams with smoothed probabilities, in compact levels: of bytes, and of words.

In the trie of bytes, level ``k`` holds all n-grams of ``k`` bytes in order.  A node's children lie next to each
other on the next level, so one monotone sequence of pointers, in Elias-Fano form, finds
them, and a child is looked up by searching its byte among the successors of its context.
Probabilities and back-off weights are quantised to 16 bits.  All levels lie in one file of
arrays, which readers map into memory.
"""

from __future__ import annotations

import io
from collections.abc import Callable
from urllib.parse import unquote, urlparse

import numpy as np

STEP = 2.0 ** -11            # log10 units of a quantised value, down to -32


class EliasFano:
    """A non-decreasing sequence of integers in about ``2 + log2(top / n)`` bits each.

    Low bits are stored as they are.  High bits are a bit row in which the ``i``-th one
    stands at ``high(i) + i``; ones counted up to each word let any of them be found.
    """

    def __init__(self, low: np.ndarray, words: np.ndarray, counts: np.ndarray, bits: int):
        self.low, self.words, self.counts, self.bits = low, words, counts, bits

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) + 1
        bits = max(0, min(16, int(top / n).bit_length() - 1))
        high = (values >> bits) + np.arange(n)
        row = np.zeros((int(high[-1]) // 64 + 1) * 64, np.uint8)
        row[high] = 1
        words = np.packbits(row, bitorder="little").view(np.uint64)
        counts = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]).astype(np.uint32)
        width = np.uint8 if bits <= 8 else np.uint16
        return cls((values & ((1 << bits) - 1)).astype(width), words, counts, bits)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.counts, at, "right") - 1
        rest = (at - self.counts[word]).astype(np.int64)
        held = self.words[word]
        place = np.zeros(len(at), np.int64)
        for half in (32, 16, 8, 4, 2, 1):      # halve the word until one bit is left
            lower = held & np.uint64((1 << half) - 1)
            ones = np.bitwise_count(lower).astype(np.int64)
            up = rest >= ones
            rest -= np.where(up, ones, 0)
            place += np.where(up, half, 0)
            held = np.where(up, held >> np.uint64(half), lower)
        return (word * 64 + place - at) << self.bits | self.low[at]


def build(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> bytes:
    """The file of a trie whose ``levels`` hold sorted n-gram codes, log10 probabilities and
    log10 back-off weights.  Each n-gram's prefix must be on the level before."""
    arrays: dict[str, np.ndarray] = {}
    for k, (codes, probability, weight) in enumerate(levels):
        arrays[f"symbol{k}"] = (codes & 255).astype(np.uint8)
        for name, values in (("probability", probability), ("weight", weight)):
            arrays[f"{name}{k}"] = np.clip(np.round(-values / STEP), 0, 65535).astype(np.uint16)
        parents = levels[k - 1][0] if k else np.zeros(1, np.int64)
        starts = np.append(np.searchsorted(codes >> 8, parents), len(codes))
        pointer = EliasFano.encode(starts)
        arrays |= {f"low{k}": pointer.low, f"words{k}": pointer.words, f"counts{k}": pointer.counts,
                   f"bits{k}": np.array([pointer.bits])}
    out, at, head = io.BytesIO(), 0, []
    for name, values in arrays.items():
        head.append(f"{name} {values.dtype.str} {len(values)} {at}")
        out.write(values.tobytes())
        out.write(b"\0" * (-values.nbytes % 64))
        at += values.nbytes + -values.nbytes % 64
    index = "\n".join(head).encode()
    return len(index).to_bytes(8, "little") + index + b"\0" * (-(8 + len(index)) % 64) + out.getvalue()


class NgramTrie:
    """Read access to a trie file at a path or URI."""

    def __init__(self, uri: str):
        import pyarrow as pa
        from pyarrow import fs

        place = urlparse(uri)
        if place.scheme in ("", "file"):
            buffer = pa.memory_map(unquote(place.path)).read_buffer()
        else:
            system, path = fs.FileSystem.from_uri(uri)
            buffer = system.open_input_file(path).read_buffer()
        size = int.from_bytes(buffer[:8].to_pybytes(), "little")
        base = 8 + size + -(8 + size) % 64
        arrays = {}
        for line in buffer[8: 8 + size].to_pybytes().decode().split("\n"):
            name, kind, length, at = line.split()
            arrays[name] = np.frombuffer(buffer, np.dtype(kind), int(length), base + int(at))
        self.order = sum(name.startswith("symbol") for name in arrays)
        self.levels = [(arrays[f"symbol{k}"], arrays[f"probability{k}"], arrays[f"weight{k}"],
                        EliasFano(arrays[f"low{k}"], arrays[f"words{k}"], arrays[f"counts{k}"], int(arrays[f"bits{k}"][0])))
                       for k in range(self.order)]

    def _find(self, codes: np.ndarray, length: int) -> np.ndarray:
        """Node of each n-gram of ``length`` bytes, -1 if there is none."""
        node = np.zeros(len(codes), np.int64)
        live = np.arange(len(codes))
        for k in range(length):
            symbols, _, _, pointer = self.levels[k]
            wanted = (codes[live] >> (8 * (length - 1 - k)) & 255).astype(np.uint8)
            low, hit = _successors(symbols, pointer, node[live], wanted)
            node[live[~hit]] = -1
            node[live[hit]] = low[hit]
            live = live[hit]
        return node

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each n-gram after the bytes before it."""
        out = np.zeros(len(codes))
        rest = np.arange(len(codes))
        for length in range(self.order, 0, -1):
            gram = codes[rest] & ((1 << 8 * length) - 1)
            node = self._find(gram, length)
            hit = node >= 0
            out[rest[hit]] -= self.levels[length - 1][1][node[hit]] * STEP
            rest, gram = rest[~hit], gram[~hit]
            if length > 1 and len(rest):
                context = self._find(gram >> 8, length - 1)
                seen = context >= 0
                out[rest[seen]] -= self.levels[length - 2][2][context[seen]] * STEP
        out[rest] -= 4.0                       # a byte that training never saw
        return out


class WordTrie:
    """Pairs of words, and the words that follow each, under their hashes.

    Pairs lie in order on the first level; the successors of each lie next to each other on
    the second, found by an Elias-Fano sequence of pointers.  A pair keeps its count and a
    successor its smoothed share of the pair's occurrences, both quantised to one byte on a
    logarithmic scale; zero means that training never saw it.
    """

    SCALE = 24.0                 # quantised steps for a factor of ten

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, pointer: EliasFano, follows: np.ndarray, shares: np.ndarray):
        self.pairs, self.counts, self.pointer, self.follows, self.shares = pairs, counts, pointer, follows, shares

    @classmethod
    def build(cls, pairs: np.ndarray, counts: np.ndarray, fans: np.ndarray, follows: np.ndarray,
              follow_counts: np.ndarray, prior: float, bits: int) -> WordTrie:
        """Add up counts of pairs, each with ``fans`` successors of so many bits, wherever they repeat.

        A successor's share is its count over the pair's count and ``prior``, which is what
        the pair leaves to shorter contexts.
        """
        nodes, index = np.unique(pairs[counts > 0], return_inverse=True)
        total = np.bincount(index, counts[counts > 0], len(nodes))
        place = np.zeros(len(pairs), np.uint64)
        place[counts > 0] = index
        used = follow_counts > 0
        codes, index = np.unique(np.repeat(place, fans)[used] << np.uint64(bits) | follows[used], return_inverse=True)
        parent = (codes >> np.uint64(bits)).astype(np.int64)
        share = np.bincount(index, follow_counts[used], len(codes)) / (total[parent] + prior)
        pointer = EliasFano.encode(np.append(0, np.cumsum(np.bincount(parent, minlength=len(nodes)))))
        return cls(nodes, (1 + np.minimum(np.round(np.log10(total) * cls.SCALE), 254)).astype(np.uint8), pointer,
                   (codes & np.uint64((1 << bits) - 1)).astype(np.uint32),
                   (1 + np.minimum(np.round(-np.log10(share) * cls.SCALE), 254)).astype(np.uint8))

    @classmethod
    def count(cls, values: np.ndarray) -> np.ndarray:
        """Counts from quantised ones."""
        return np.where(values > 0, np.round(10.0 ** ((values - 1.0) / cls.SCALE)), 0.0)

    @classmethod
    def share(cls, values: np.ndarray) -> np.ndarray:
        """Shares from quantised ones."""
        return np.where(values > 0, 10.0 ** ((1.0 - values) / cls.SCALE), 0.0)

    def nodes_of(self, pairs: np.ndarray) -> np.ndarray:
        """The node of each pair, -1 if there is none."""
        if not len(self.pairs):
            return np.full(len(pairs), -1)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, at, -1)

    def counts_of(self, nodes: np.ndarray) -> np.ndarray:
        """Quantised counts of nodes."""
        return np.append(self.counts, np.uint8(0))[nodes]

    def shares_of(self, nodes: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """Quantised shares of words among the successors of their nodes."""
        out = np.zeros(len(nodes), np.uint8)
        live = np.flatnonzero(nodes >= 0)
        if len(live) and len(self.follows):
            at, found = _successors(self.follows, self.pointer, nodes[live], follows[live].astype(np.uint32))
            out[live[found]] = self.shares[at[found]]
        return out


def _successors(symbols: np.ndarray, pointer: EliasFano, nodes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search each wanted symbol among the successors of its node: its place, and whether it is there."""
    low, end = pointer[nodes], pointer[nodes + 1]
    high = end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = open_ & (symbols[np.minimum(middle, len(symbols) - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low, (low < end) & (symbols[np.minimum(low, len(symbols) - 1)] == wanted)


def smoothed_levels(codes: np.ndarray, counts: np.ndarray, order: int, smooth: Callable
                    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All levels for the given counts of n-grams of ``order`` bytes.

    ``smooth`` takes columns of bytes, counts and the alphabet's size, and returns functions
    for probabilities and for the weight a context leaves to the next shorter one.
    """
    def columns(grams: np.ndarray, length: int) -> list[np.ndarray]:
        return [grams >> 8 * k & 255 for k in range(length - 1, -1, -1)]

    probability, weight = smooth(columns(codes, order), counts, 256)
    held = [codes]
    for length in range(order - 1, 0, -1):
        held.append(np.unique(np.concatenate([codes & ((1 << 8 * length) - 1), held[-1] >> 8])))
    held.reverse()
    levels = []
    for length, grams in enumerate(held, 1):
        own = columns(grams, length)
        back = weight(own, length + 1, len(grams)) if length < order else np.ones(len(grams))
        levels.append((grams, np.log10(np.maximum(probability(own), 1e-30)), np.log10(np.maximum(back, 1e-30))))
    return levels
