"""Count subword tokens of whole texts by merging symbol pairs in ragged arrays.

Texts are cut into pre-tokens at spaces, which no vocabulary piece crosses.  The distinct
pre-tokens of a batch lie in one ragged array of symbols; each round applies every
pre-token's lowest-rank pair at once, until no pair can merge.  What survives is counted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskiln.llm.ragged import SpanCache, codepoints, distinct, gather, row_slices, span_hashes, utf8

CONTEXT_TOKENS = 4096
SPACE_MARK = 0x2581          # how the vocabulary writes a space
NO_RANK = np.int64(2**40)
SYMBOL_BITS = 20


class PairMerger:
    """Token counts under a byte-pair vocabulary with scores and byte fallback."""

    def __init__(self, model: str):
        import sentencepiece

        vocab = sentencepiece.SentencePieceProcessor(model_file=model)
        usable = [i for i in range(vocab.vocab_size())
                  if not (vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_byte(i) or vocab.is_unused(i))]
        pieces = {vocab.id_to_piece(i): i for i in usable}
        order = sorted({-vocab.get_score(i) for i in usable})
        level = {score: rank for rank, score in enumerate(order)}
        # characters that only occur inside longer pieces are symbols of their own
        symbols = dict(pieces)
        for char in sorted({c for piece in pieces for c in piece} - set(pieces)):
            symbols[char] = vocab.vocab_size() + len(symbols)
        self.cost = np.ones(vocab.vocab_size() + len(symbols) + 1, np.int64)
        for char, symbol in symbols.items():
            if char not in pieces:
                self.cost[symbol] = len(char.encode())
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for char, symbol in symbols.items():
            if len(char) == 1:
                self.symbol_of[ord(char)] = symbol
        self.unknown = len(self.cost) - 1
        pairs = {}
        for piece, merged in pieces.items():
            for cut in range(1, len(piece)):
                a, b = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a << SYMBOL_BITS | b] = (level[-vocab.get_score(merged)], merged)
        self._index(pairs)
        self.cache = SpanCache()

    def _index(self, pairs: dict[int, tuple[int, int]]) -> None:
        """An open-addressing table from pair to rank and merged symbol."""
        keys = np.array(list(pairs), np.int64)
        values = np.array([rank << SYMBOL_BITS | merged for rank, merged in pairs.values()], np.int64)
        self.mask = (1 << (8 * len(keys)).bit_length()) - 1
        self.pair_keys = np.full(self.mask + 1, -1, np.int64)
        self.pair_values = np.full(self.mask + 1, NO_RANK << SYMBOL_BITS, np.int64)
        self.probes, at = 0, self._slot(keys)
        while len(keys):
            self.probes += 1
            free = np.flatnonzero(self.pair_keys[at] == -1)
            _, first = np.unique(at[free], return_index=True)
            put = free[first]
            self.pair_keys[at[put]], self.pair_values[at[put]] = keys[put], values[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, values, at = keys[rest], values[rest], (at[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(40)).astype(np.int64) & self.mask

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged symbol of each pair, packed; ``NO_RANK`` where it cannot merge."""
        keys = left.astype(np.int64) << SYMBOL_BITS | right
        at = self._slot(keys)
        found = np.where(self.pair_keys[at] == keys, self.pair_values[at], NO_RANK << SYMBOL_BITS)
        open_ = np.flatnonzero((self.pair_keys[at] != keys) & (self.pair_keys[at] != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & self.mask
            hit = self.pair_keys[at[open_]] == keys[open_]
            found[open_[hit]] = self.pair_values[at[open_[hit]]]
            open_ = open_[~hit & (self.pair_keys[at[open_]] != -1)]
        return found

    def count(self, points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Surviving symbols of each sequence of code points; ``starts`` ends with the total."""
        symbols = self.symbol_of[points]
        lone = np.flatnonzero(symbols < 0)
        counts = np.zeros(len(starts) - 1, np.int64)
        owner = np.repeat(np.arange(len(counts)), np.diff(starts))
        if len(lone):                      # not in the vocabulary: one token per UTF-8 byte
            wide = points[lone]
            extra = (wide > 0x7F).astype(np.int64) + (wide > 0x7FF) + (wide > 0xFFFF)
            counts += np.bincount(owner[lone], extra, len(counts)).astype(np.int64)
            symbols[lone] = self.unknown
        merges = np.full(len(symbols), NO_RANK << SYMBOL_BITS)
        merges[:-1] = self._merges(symbols[:-1], symbols[1:])
        merges[:-1][owner[1:] != owner[:-1]] = NO_RANK << SYMBOL_BITS
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(first, append=len(owner))
            rank = merges >> SYMBOL_BITS
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == NO_RANK
            if done.any():                 # these sequences are final: count and drop them
                still = np.repeat(~done, sizes)
                counts += np.bincount(owner[~still], self.cost[symbols[~still]], len(counts)).astype(np.int64)
                symbols, owner, merges, rank = symbols[still], owner[still], merges[still], rank[still]
                sizes, lowest = sizes[~done], lowest[~done]
                if not len(symbols):
                    break
            chosen = rank == np.repeat(lowest, sizes)
            at = np.flatnonzero(chosen)
            # in a run such as "aaaa" every other pair merges, from the left
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = merges[at] & ((1 << SYMBOL_BITS) - 1)
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, owner, merges = symbols[keep], owner[keep], merges[keep]
            renew = np.concatenate([moved, moved[moved > 0] - 1])
            after = np.minimum(renew + 1, len(symbols) - 1)
            fresh = self._merges(symbols[renew], symbols[after])
            fresh[(owner[renew] != owner[after]) | (after == renew)] = NO_RANK << SYMBOL_BITS
            merges[renew] = fresh
        return counts

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a space is put before a text that is not empty."""
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), chr(SPACE_MARK), " ")
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        marked = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), nothing, space), texts, nothing)
        data, offsets = utf8(marked)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        if self.symbol_of[10] < 0:         # a line feed never merges, so it stands alone
            cut[:-1] |= data == 10
            cut[1:] |= data == 10
        cut[offsets] = True
        cut[len(data)] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, first, index = distinct(span_hashes(data, starts, ends))
        new = np.flatnonzero(self.cache.missing(keys))
        if len(new):
            begin, size = starts[first[new]], (ends - starts)[first[new]]
            points, at = codepoints(data[gather(begin, size)], np.concatenate([[0], np.cumsum(size)]))
            points = np.where(points == 32, SPACE_MARK, points)
            counts = self.count(points, at)
            self.cache.add(keys[new], np.ones(len(new), np.int64), counts.astype(np.uint32))
        where, _ = self.cache.find(keys)
        total = np.concatenate([[0], np.cumsum(self.cache.values[where][index], dtype=np.int64)])
        return np.diff(total[np.searchsorted(starts, offsets)])


def count_tokens(docs: DataFrame, model: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Tokens of every whole text of ``docs`` (doc_id, text) under the vocabulary at ``model``.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens), a
    row per input row: repeated rows repeat, a NULL or empty text has no tokens, an empty
    table gives an empty result.  Extra columns are ignored.
    """
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(model)
        for part in row_slices(batches, "text"):
            text = part.column("text")
            tokens = merger(text)
            size = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), size, pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k-piece vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
