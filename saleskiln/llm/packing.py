"""Pack tokenized documents into fixed-length training sequences, best-two-fit.

Only documents longer than a sequence are cut: into full pieces, the first of which may be
shorter.  How pieces share sequences depends on their lengths alone, so the packing is
planned on the histogram of lengths (at most one row per possible length, whatever the
number of documents): each planned bin carries the number of times it repeats.  Pieces
then take their places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleskiln.llm.ragged import SPACE, SpanCache, distinct, gather, row_slices, span_hashes, utf8
from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
RANK_BUCKET_ROWS = 100_000
SLICE_BYTES = 500_000        # text encoded at once; each byte takes some 50 bytes then
CACHED_CHUNKS = 300_000      # distinct chunks whose ids a task remembers
# The byte-level split of the vocabulary: contractions, letters, digits, other signs, white space
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class ByteEncoder:
    """Token ids of whole texts by a byte-level BPE ``tokenizer.json``, without added tokens.

    Texts are cut where white space follows other characters, which the vocabulary's split
    never crosses, and each distinct chunk is encoded once.  Special-token strings inside a
    text become their special ids, the default of the file's library.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in piece): rank
                 for piece, rank in spec["model"]["vocab"].items() if piece not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.widths = np.zeros(self.encoding.n_vocab, np.int64)
        self.widths[list(ranks.values())] = [len(piece) for piece in ranks]
        self.cache = SpanCache(CACHED_CHUNKS)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and the row offsets into them."""
        starts = chunk_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, first, index = distinct(span_hashes(data, starts, ends))
        new = np.flatnonzero(self.cache.missing(keys))
        self.cache.add(keys[new], *self._encode(data, starts[first[new]], ends[first[new]]))
        at, size = self.cache.find(keys)
        sizes = size[index]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.cache.values[gather(at[index], sizes)], total[np.searchsorted(starts, offsets)]


    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each chunk, and the ids.

        Chunks that open with one space before an ASCII sign and end in no space keep their
        ids when joined, so they are encoded in one call; the others go one by one.
        """
        joins = (ends - starts > 1) & SPACE[data[starts]] & ~SPACE[data[ends - 1]]
        second = data[np.minimum(starts + 1, len(data) - 1)]
        joins &= ~SPACE[second] & (second < 0x80)
        plain, rest = np.flatnonzero(joins), np.flatnonzero(~joins)
        sizes = (ends - starts)[plain]
        text = data[gather(starts[plain], sizes)].tobytes().decode("utf-8")
        if any(token in text for token in self.encoding.special_tokens_set):
            plain, rest, sizes, text = plain[:0], np.arange(len(starts)), sizes[:0], ""
        ids = np.array(self.encoding.encode_ordinary(text), np.uint32)
        stops = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(sizes)) + 1
        lengths = np.zeros(len(starts), np.int64)
        lengths[plain] = np.diff(stops, prepend=0)
        singles = [self.encoding.encode(data[a:b].tobytes().decode("utf-8"), allowed_special="all")
                   for a, b in zip(starts[rest].tolist(), ends[rest].tolist(), strict=True)]
        lengths[rest] = [len(row) for row in singles]
        values = np.zeros(int(lengths.sum()), np.uint32)
        at = np.cumsum(lengths) - lengths
        values[gather(at[plain], lengths[plain])] = ids
        values[gather(at[rest], lengths[rest])] = [i for row in singles for i in row]
        return lengths, values


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut without changing their tokens.

    Before ASCII white space that follows an ASCII non-space; after other characters, which
    may be Unicode white space, only where a single space precedes an ASCII non-space.
    """
    space = SPACE[data]
    solid = ~space & (data < 0x80)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[1:-1] = space[1:] & solid[:-1]
        cut[1:-2] |= space[1:-1] & (data[:-2] >= 0x80) & solid[2:]
    cut[offsets] = True
    cut[len(data)] = False
    return np.flatnonzero(cut)


def cut_texts(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_token: int,
              with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of all documents of some record batches (doc_id, text)."""
    encoder = ByteEncoder(tokenizer)
    for part in row_slices(batches, "text", SLICE_BYTES):
        ids, ends = encoder(*utf8(part.column("text")))
        rows: list[tuple] = []
        for doc, a, b in zip(part.column("doc_id").to_pylist(), ends[:-1].tolist(),
                             ends[1:].tolist(), strict=True):
            raw = np.append(ids[a:b], end_token).astype("<u4").tobytes()
            total = len(raw) // 4
            at, piece = 0, 0
            while at < total:
                size = (total - at) % capacity or capacity
                cut = raw[4 * at: 4 * (at + size)]
                rows.append((doc, piece, at, size, zlib.crc32(cut), cut)[: 6 if with_ids else 5])
                at, piece = at + size, piece + 1
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = list(zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=False)], names[: len(columns)])


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_token: int,
                  with_ids: bool) -> DataFrame:
    """One row per piece of each document, with the checksum of its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_texts(batches, tokenizer, capacity, end_token, with_ids)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, PIECES + (", ids binary" if with_ids else "")))


class Slot(NamedTuple):
    """A place in ``bins`` equal sequences, taken by pieces ``first_rank`` onwards of a length."""

    length: int
    first_rank: int
    bins: int
    offset: int
    first_sequence: int


def plan_bins(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Best-two-fit over a histogram of lengths.

    A bin is filled greedily, the longest piece that fits first.  Then its smallest piece
    gives way to the two unpacked pieces that fill the widened gap best, if they fill it
    better.  The bin repeats for as long as the lengths it uses last.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    used = dict.fromkeys(left, 0)
    slots: list[Slot] = []
    sequence = 0
    while left:
        lengths = np.array(sorted(left))
        chosen: list[int] = []
        taken: dict[int, int] = {}
        gap, top = capacity, len(lengths)
        while (top := min(top, int(np.searchsorted(lengths, gap, "right")))) > 0:
            length = int(lengths[top - 1])
            fits = min(gap // length, left[length])
            chosen += [length] * fits
            taken[length] = fits
            gap -= fits * length
            top -= 1
        if gap and len(chosen) > 1 and (pair := _best_pair(lengths, left, taken, gap + chosen[-1])):
            if sum(pair) > chosen[-1]:
                taken[chosen.pop()] -= 1
                for length in pair:
                    chosen.append(length)
                    taken[length] = taken.get(length, 0) + 1
        repeats = min(left[length] // n for length, n in taken.items() if n)
        offset = 0
        for length in chosen:
            slots.append(Slot(length, used[length], repeats, offset, sequence))
            used[length] += repeats
            offset += length
        for length, n in taken.items():
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return slots


def _best_pair(lengths: np.ndarray, left: dict[int, int], taken: dict[int, int],
               room: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum that fits ``room``."""
    spare = np.array([left[int(x)] - taken.get(int(x), 0) for x in lengths])
    free, spare = lengths[spare > 0], spare[spare > 0]
    if not len(free):
        return None
    other = np.searchsorted(free, room - free, "right") - 1
    own = np.arange(len(free))
    other = np.where((other == own) & (spare < 2), other - 1, other)
    total = np.where(other >= 0, free + free[other], 0)
    best = int(np.argmax(total))
    return (int(free[best]), int(free[other[best]])) if total[best] else None


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
         end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start (ids of the document before it), length,
    ids_crc32 (of its little-endian 32-bit ids), sequence_id and offset (its place there),
    and with ``with_ids`` the ids themselves.  A NULL or empty text is its end token alone.
    Repeated rows and NULL ids are packed like any other row; an empty table gives an empty
    result.  Extra columns are ignored.
    """
    spark = docs.sparkSession
    cut = cut_documents(docs, tokenizer, capacity, end_token, with_ids)
    written = staged(cut.withColumn("number", F.monotonically_increasing_id()), new_run_dir(spark, "packing"))
    pieces = written.drop("ids")
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = plan_bins(counts, capacity)
    # a rank among pieces of one length, built from buckets so that no length meets in one task
    buckets = max(1, sum(counts.values()) // RANK_BUCKET_ROWS)
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (keyed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
             .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = (keyed.withColumn("place", F.row_number().over(within))
              .join(sizes, ["length", "bucket"])
              .withColumn("rank", F.col("place") + F.col("ahead") - 1))
    plan = spark.createDataFrame(
        slots, "length bigint, first_rank bigint, bins bigint, offset bigint, first_sequence bigint")
    since = F.col("rank") - F.col("first_rank")
    packed = ranked.join(F.broadcast(plan), "length").where((since >= 0) & (since < F.col("bins")))
    if with_ids:        # ids join at the end, spread evenly, and never meet by length
        packed = packed.join(written.select("number", "ids"), "number")
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("first_sequence") + since).alias("sequence_id"), "offset",
                         *(["ids"] if with_ids else []))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into 1024-token sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
