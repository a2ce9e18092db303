"""Score texts with a model of words in context learned from the corpus, beside a word-count baseline.

A word is scored after the two words before it.  The shares of all runs of one, two and three
words in the training texts are mixed, the longer runs more the better their context is known.
A text begins after the end of another, so first words have a context too.

Runs lie in Elias-Fano tries, one for each hash partition of the pairs of words: a pair is a
node, and the words that follow it are its successors.  The hash covers both words, so that the
many pairs after a frequent word are spread over all partitions.  Each task sends the distinct
runs of its texts to their partitions, which build their tries from the training counts, look
up every run and return what they found.

Below the contexts, a word's probability mixes its share of all training words with its spelling:
each byte depends on those before it within the word, and a space ends a word.  UTF-8 in lower
case has at most 4.4 million different runs of three bytes, so the trie made of them, and what
the driver gathers to build it, stay below 100 MB however large the corpus.  As in the
baseline, a word that training never saw is one event, "unknown": its probability is what
spelling leaves beside the known words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskiln.llm.language_id import kneser_ney
from saleskiln.llm.ngram_trie import STEP, NgramTrie, WordTrie, build, smoothed_levels
from saleskiln.llm.ragged import LOWER, distinct, gather, mix, row_slices, span_hashes, utf8, word_spans
from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged

ORDER = 3                    # bytes in an n-gram; four would allow 540 million n-grams
SPELLING_SHARE = 0.2         # of a word's probability that comes from its spelling
PRIORS = (3000.0, 3.0)      # a context of one word, and of two, seen so often counts as much as the shorter one;
                             # chosen on a fifth of the training texts, learning from the others
BUCKET_BYTES = 16 << 20      # text whose words one task counts
SLICE_BYTES = 4_000_000      # text whose runs are sent together
WORD_BITS = 56               # of a word's hash that are sent to be counted
CONTEXT_BITS = 40            # of a word's hash that tell words apart in runs
PAIR_BITS = 48               # of a pair's hash that are sent
NEXT_BITS = 24               # of a word's hash that tell the successors of a pair apart
SPACE, END = 32, 10          # what ends a word, and what ends a text
END_WORD = np.uint64(0x0E4D << 64 - CONTEXT_BITS)
END_SHORT = END_WORD >> np.uint64(64 - CONTEXT_BITS)
NO_ID = -(2**63)


def _words(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Distinct words of some texts: hashes, bytes, starts and ends; and for each word in
    the texts its index there and its text."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    keys, one, index = distinct(span_hashes(data, starts, ends))
    return keys, data, starts[one], ends[one], index, np.repeat(np.arange(len(texts)), np.diff(first))


def _spelling(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams that spell each word and the space after it, and their word."""
    size = ends - starts
    width = size + ORDER                     # spaces before, one after
    padded = np.full(int(width.sum()), SPACE, np.int64)
    begin = np.cumsum(width) - width
    padded[gather(begin + ORDER - 1, size)] = data[gather(starts, size)]
    at = gather(begin + ORDER - 1, size + 1)
    codes = np.zeros(len(at), np.int64)
    for back in range(ORDER - 1, -1, -1):
        codes = codes << 8 | padded[at - back]
    return codes, np.repeat(np.arange(len(starts)), size + 1)


def _end_code() -> int:
    code = 0
    for _ in range(ORDER - 1):
        code = code << 8 | SPACE
    return code << 8 | END


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, index = np.unique(codes, return_inverse=True)
    return keys, np.bincount(index, counts, len(keys)).astype(np.int64)


def train(texts: DataFrame, folder: str) -> tuple[str, int] | None:
    """Learn from every text of ``texts`` (text) and write the trie below ``folder``.

    Returns the trie's URI and the number of words and ends, or None if there are no texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in row_slices(batches, "text"):
            _, data, starts, ends, index, _ = _words(part.column("text"))
            spelled, word = _spelling(data, starts, ends)
            more, n = _summed(np.append(spelled, _end_code()),
                              np.append(np.bincount(index, minlength=len(starts))[word], part.num_rows))
            codes, counts = _summed(np.concatenate([codes, more]), np.concatenate([counts, n]))
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    grams = (texts.select(F.col("text").cast("string")).mapInArrow(run, "code bigint, n bigint")
             .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
    if not grams.num_rows:
        return None
    codes, counts = grams["code"].to_numpy(), grams["n"].to_numpy()
    order = np.argsort(codes)
    levels = smoothed_levels(codes[order], counts[order], ORDER, kneser_ney)
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/trie") as out:
        out.write(build(levels))
    return f"{folder}/trie", int(counts[np.isin(codes & 255, (SPACE, END))].sum())


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the largest needs, all highest bytes first, compressed."""
    size = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, size - 1:: -1].T.tobytes()
    return bytes([size]) + len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size, n = data[0], int.from_bytes(data[1:9], "little")
    out = np.zeros((n, 8), np.uint8)
    out[:, size - 1:: -1] = np.frombuffer(pa.decompress(data[9:], n * size, "zstd", asbytes=True), np.uint8).reshape(size, n).T
    return out.view("<u8").ravel()


def _gaps(keys: np.ndarray, bits: int) -> np.ndarray:
    """Differences of mostly rising keys of so many bits, which are shorter than the keys."""
    return np.diff(keys, prepend=np.uint64(0)) & np.uint64((1 << bits) - 1)


def _keys(gaps: np.ndarray, bits: int) -> np.ndarray:
    return np.cumsum(gaps, dtype=np.uint64) & np.uint64((1 << bits) - 1)


class Runs(NamedTuple):
    """The distinct pairs and triples of words in some texts, in the order of the pairs' hashes."""

    pairs: np.ndarray        # hashes
    pair_at: np.ndarray      # the pair that ends at each token
    fans: np.ndarray         # how many different words follow each pair
    follows: np.ndarray      # hashes of these words, pair after pair
    triple_at: np.ndarray    # the triple that ends at each token, -1 for the first of a text


def _runs(words: np.ndarray, tokens: np.ndarray) -> Runs:
    """Find the runs in ``tokens``, which index ``words``: short hashes, with the end of a text."""
    own = words[tokens]
    before = np.append(END_SHORT, own[:-1])
    pairs, _, pair_at = distinct(mix(mix(before + np.uint64(1)) + own))
    later = np.flatnonzero(before != END_SHORT)
    follow = own[later] >> np.uint64(CONTEXT_BITS - NEXT_BITS)
    triples, _, index = distinct(pair_at[later - 1].astype(np.uint64) << np.uint64(NEXT_BITS) | follow)
    triple_at = np.full(len(tokens), -1)
    triple_at[later] = index
    fans = np.bincount((triples >> np.uint64(NEXT_BITS)).astype(np.int64), minlength=len(pairs))
    return Runs(pairs, pair_at, fans, triples & np.uint64((1 << NEXT_BITS) - 1), triple_at)


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted hashes; a bucket is a range of them."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1).astype(np.uint64))


FIELDS = ["words", "spelled", "counts", "pairs", "pair_counts", "fans", "follows", "triple_counts", "tokens", "meta"]
PACKED = "bucket int, part bigint, kind int, " + ", ".join(f"{name} binary" for name in FIELDS)
COUNTED = PACKED + ", types bigint, spelling double"
SCORED = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, "
          "types bigint, spelling double")
PACKED_TYPES = [("bucket", pa.int32()), ("part", pa.int64()), ("kind", pa.int32()), *((name, pa.binary()) for name in FIELDS)]


class _Speller:
    """Probabilities of words by their spelling; remembers those of up to two million n-grams."""

    def __init__(self, trie: str):
        self.model = NgramTrie(trie)
        self.codes, self.values = np.zeros(0, np.int64), np.zeros(0)

    def log10(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word, and for the end of a text after them."""
        codes, word = _spelling(data, starts, ends)
        grams, where = np.unique(np.append(codes, _end_code()), return_inverse=True)
        if len(self.codes) > 2_000_000:
            self.codes, self.values = np.zeros(0, np.int64), np.zeros(0)
        new = np.setdiff1d(grams, self.codes, assume_unique=True)
        merged = np.concatenate([self.codes, new])
        order = np.argsort(merged)
        self.codes, self.values = merged[order], np.concatenate([self.values, self.model.log10(new)])[order]
        value = self.values[np.searchsorted(self.codes, grams)][where]
        return np.append(np.bincount(word, value[:-1], len(starts)), value[-1]).astype(np.float32)


def _send(batches: Iterator[pa.RecordBatch], trie: str | None, buckets: int) -> Iterator[pa.RecordBatch]:
    """Spell the words of each text, and send all runs of words to their buckets."""
    speller = _Speller(trie) if trie else None
    number = TaskContext.get().partitionId() << 32    # the same on every attempt of the task
    for slice_ in row_slices(batches, "text", SLICE_BYTES):
        yield pa.RecordBatch.from_pylist(_messages(slice_, speller, number, buckets), pa.schema(PACKED_TYPES))
        number += 1


def _messages(slice_: pa.RecordBatch, speller: _Speller | None, number: int, buckets: int) -> list[dict]:
    """Rows of kind 0 hold what one bucket counts, a row of kind 1 the texts as numbers of words."""
    rows = slice_.num_rows
    words, data, starts, ends, index, doc = _words(slice_.column("text"))
    spelled = speller.log10(data, starts, ends) if speller else np.zeros(len(words) + 1, np.float32)
    del data, starts, ends
    # every text ends in one more token, the same for all
    order = np.argsort(np.append(words, END_WORD))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    words = np.append(words, END_WORD)[order]
    spelled = np.clip(np.round(-spelled[order] / STEP), 0, 65535).astype(np.int64)
    size = np.bincount(doc, minlength=rows) + 1
    tokens = np.full(int(size.sum()), rank[-1])
    tokens[np.arange(len(index)) + doc] = rank[index]
    learned = slice_.column("learned").to_numpy(zero_copy_only=False).astype(np.int64)
    ids = pc.fill_null(slice_.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)
    use = np.repeat(learned, size)
    counts = np.bincount(tokens, use, len(words)).astype(np.int64)
    runs = _runs(words >> np.uint64(64 - CONTEXT_BITS), tokens)
    pair_counts = np.bincount(runs.pair_at, use, len(runs.pairs)).astype(np.int64)
    later = runs.triple_at >= 0
    triple_counts = np.bincount(runs.triple_at[later], use[later], len(runs.follows)).astype(np.int64)
    word_cuts, pair_cuts = _cuts(words, buckets), _cuts(runs.pairs, buckets)
    triple_cuts = np.append(0, np.cumsum(runs.fans))[pair_cuts]
    empty = dict.fromkeys(FIELDS, b"")
    out = [empty | {"bucket": number % buckets, "part": number, "kind": 1, "tokens": _pack(tokens),
                    "meta": np.concatenate([ids, learned, size]).tobytes()}]
    for bucket in range(buckets):
        own, pair, triple = (slice(c[bucket], c[bucket + 1]) for c in (word_cuts, pair_cuts, triple_cuts))
        if own.start < own.stop or pair.start < pair.stop:
            out.append(empty | {
                "bucket": bucket, "part": number, "kind": 0, "spelled": _pack(spelled[own]), "counts": _pack(counts[own]),
                "words": _pack(_gaps(words[own] >> np.uint64(64 - WORD_BITS), WORD_BITS)),
                "pairs": _pack(_gaps(runs.pairs[pair] >> np.uint64(64 - PAIR_BITS), PAIR_BITS)),
                "pair_counts": _pack(pair_counts[pair]), "fans": _pack(runs.fans[pair]),
                "follows": _pack(runs.follows[triple]), "triple_counts": _pack(triple_counts[triple])})
    return out


def _count_words(rows: list[dict]) -> tuple[int, float]:
    """Replace each part's counts by the sums over all parts, and the hashes of its words by short ones.

    Returns how many of the words training saw, and the probability of spelling them."""
    sent = [_keys(_unpack(r["words"]), WORD_BITS) for r in rows]
    words, one, index = distinct(np.concatenate(sent))
    total = np.bincount(index, np.concatenate([_unpack(r["counts"]) for r in rows]), len(words)).astype(np.int64)
    spelled = np.concatenate([_unpack(r["spelled"]) for r in rows])[one[total > 0]]
    begin = 0
    for r, own in zip(rows, sent, strict=True):
        r["counts"] = _pack(total[index[begin: begin + len(own)]])
        r["words"] = _pack(_gaps(own >> np.uint64(WORD_BITS - CONTEXT_BITS), CONTEXT_BITS))
        begin += len(own)
    return int(np.sum(total > 0)), float((10.0 ** (-STEP * spelled)).sum())


def _look_up(rows: list[dict]) -> None:
    """Build the trie of one bucket from the training counts that all parts sent, and replace
    each part's counts by what the trie holds."""
    pairs = [_keys(_unpack(r["pairs"]), PAIR_BITS) for r in rows]
    fans = [_unpack(r["fans"]).astype(np.int64) for r in rows]
    follows = [_unpack(r["follows"]) for r in rows]
    trie = WordTrie.build(
        np.concatenate(pairs), np.concatenate([_unpack(r["pair_counts"]) for r in rows]), np.concatenate(fans),
        np.concatenate(follows), np.concatenate([_unpack(r["triple_counts"]) for r in rows]), PRIORS[1], NEXT_BITS)
    for r, pair, fan, follow in zip(rows, pairs, fans, follows, strict=True):
        node = trie.nodes_of(pair)
        r["pair_counts"] = _pack(trie.counts_of(node))
        r["triple_counts"] = _pack(trie.shares_of(np.repeat(node, fan), follow))
        r["pairs"] = r["fans"] = r["follows"] = b""


def _count(table: pa.Table) -> pa.Table:
    """Count one bucket's words and runs, and return to each part what was found.

    The first row also tells how many words training saw, and the probability of spelling them.
    """
    rows = [r | {"types": 0, "spelling": 0.0} for r in table.to_pylist()]
    sent = [r for r in rows if r["kind"] == 0]
    if sent:
        _look_up(sent)
        sent[0]["types"], sent[0]["spelling"] = _count_words(sent)
    return pa.Table.from_pylist(rows, pa.schema([*PACKED_TYPES, ("types", pa.int64()), ("spelling", pa.float64())]))


def _score(table: pa.Table, total: int) -> pa.Table:
    """Score some texts by what all buckets found; ``total`` is the number of training
    words and ends.  What all texts share for unknown words and the number of types is left out."""
    rows = sorted(table.to_pylist(), key=lambda r: (r["kind"], r["bucket"]))
    own = rows.pop()
    tokens = _unpack(own["tokens"]).astype(np.int64)
    ids, learned, size = np.frombuffer(own["meta"], np.int64).reshape(3, -1)
    # words and pairs are in the order of their hashes, and so are the buckets
    words = np.concatenate([_keys(_unpack(r["words"]), CONTEXT_BITS) for r in rows])
    counts, spelled, pair_values, triple_values = (
        np.concatenate([_unpack(r[c]) for r in rows]).astype(np.int64) for c in ("counts", "spelled", "pair_counts", "triple_counts"))
    runs = _runs(words, tokens)
    n = counts[tokens]
    seen = n > 0
    spelled = 10.0 ** (-STEP * spelled)
    chance = np.where(seen, (1 - SPELLING_SHARE) * n / max(total, 1) + SPELLING_SHARE * spelled[tokens], 1.0)
    context = np.append(counts[tokens[-1]], n[:-1])       # a text begins after the end of another
    pairs = WordTrie.count(pair_values)[runs.pair_at]
    chance = (pairs + PRIORS[0] * chance) / (context + PRIORS[0])
    context = np.append(0, pairs[:-1])
    share = np.where(runs.triple_at >= 0, np.append(WordTrie.share(triple_values), 0)[runs.triple_at], 0)
    chance = np.where(runs.triple_at >= 0, share + PRIORS[1] / (context + PRIORS[1]) * chance, chance)
    doc = np.repeat(np.arange(len(ids)), size)
    first = np.arange(len(ids)) == 0
    return pa.table({
        "doc_id": pa.array(ids, mask=ids == NO_ID), "held_out": pa.array(learned == 0), "n_tokens": size,
        "n_known": np.bincount(doc, seen, len(ids)).astype(np.int64), "base_score": np.bincount(doc, np.log10(n + 0.5), len(ids)),
        "score": np.bincount(doc, np.log10(np.minimum(chance, 1.0)), len(ids)),
        "types": first * sum(r["types"] for r in rows), "spelling": first * float(sum(r["spelling"] for r in rows))})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from the rows where ``learn`` holds.

    Returns doc_id, held_out, n_tokens (words and one end), n_known, train_tokens, base_score
    (log10 probability under smoothed word counts) and score (under the model).  A NULL
    text is an empty one, which is its end alone; repeated rows are learned from and scored
    each time; without training rows the score is 0; extra columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learned"))
    folder = new_run_dir(spark, "language_model")
    folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"
    trie, total = train(rows.where("learned"), folder) or (None, 0)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(1 + size // BUCKET_BYTES)
    packed = rows.mapInArrow(partial(_send, trie=trie, buckets=buckets), PACKED)

    def score(table: pa.Table) -> pa.Table:
        return _score(table, total)

    scored = staged(packed.groupBy("bucket").applyInArrow(_count, COUNTED)
                    .groupBy("part").applyInArrow(score, SCORED), f"{folder}/scores")
    types, spelling = scored.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("spelling"), F.lit(0.0))).first()
    unknown = math.log10(SPELLING_SHARE * max(1 - spelling, 1e-6))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") - F.col("n_tokens") * math.log10(total + 0.5 * (types + 1))).alias("base_score"),
        (F.col("score") + (F.col("n_tokens") - F.col("n_known")) * unknown if total else F.lit(0.0)).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; one id in five, by checksum, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 1)
