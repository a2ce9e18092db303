"""Mine the phrases of each language whose words keep company more than chance explains.

A phrase of two to five words that occurs a times is cut in two everywhere; with l and r
occurrences of the parts among n words, its score is the least of 1000 * a * n / (l * r).
The best phrases are found by branch and bound, best first:

* A phrase never occurs more often than either part, so its score is at most 1000 * n / f for
  the count f of any prefix, and of these the first word's is the greatest.  That bounds all
  phrases beginning with a word before one of them is counted.
* Words are expanded in waves of falling bounds.  A wave grows its phrases word by word from
  those that are frequent enough, counts the parts they are cut into, and settles a language
  once enough phrases score above the bounds of all words left.
* The corpus is read twice: to count words, and to rewrite it as ids of frequent words, which
  the waves read.  A wave's phrases travel to the tasks as a bitmap of fixed size.  Where two
  share a bit a task counts some phrase in vain; joins leave it out, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleskiln.llm.ragged import LOWER, distinct, gather, mix, row_slices, span_hashes, utf8
from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
WAVE_RATIO = 64              # a wave expands words up to this many times as frequent as the one before
BITMAP_BITS = 26             # 8 MB for each bitmap, whatever the corpus
SLICE_BYTES = 1_000_000      # text a task handles at once
SALTS = 64
STEP = np.uint64(0x9E3779B97F4A7C13)      # odd, and one less is twice an odd number
LOWEST, HIGHEST = -(2**63), 2**63 - 1

BREAK = np.zeros(256, bool)
BREAK[[ord(c) for c in ".,;:!?"] + [10, 11, 12, 13]] = True
GAP = BREAK.copy()
GAP[[9, 32]] = True


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts, ends, ids, rows and first-of-a-piece marks of all words; ids differ by language."""
    data, offsets = utf8(part.column("text"))
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~GAP[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    joined = before.copy()
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined)
    stops = ~inside
    stops[offsets] = True
    ends = np.flatnonzero(before & stops)
    row = np.searchsorted(offsets, starts, "right") - 1
    breaks = np.concatenate([[0], np.cumsum(BREAK[data])])[starts]
    opens = np.ones(len(starts), bool)
    opens[1:] = (row[1:] != row[:-1]) | (breaks[1:] != breaks[:-1])
    names, at = utf8(part.column("lang"))
    languages = span_hashes(names, at[:-1], at[1:])
    # mixed once more, as a word may be spelled like a language: "es" in "de" is not "de" in "es"
    ids = mix(span_hashes(data, starts, ends) ^ mix(languages | np.uint64(1))[row])
    return data, starts, ends, np.where(ids == 0, np.uint64(1), ids), row, opens


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each slice with their counts, and under an empty word those of each language."""
    for part in row_slices(batches, "text", SLICE_BYTES):
        data, starts, ends, ids, row, _ = _words(part)
        keys, at, index = distinct(ids)
        size = (ends - starts)[at]
        spelled = pa.LargeStringArray.from_buffers(
            len(at), pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int64)),
            pa.py_buffer(data[gather(starts[at], size)])).cast(pa.string())
        total = np.bincount(row, minlength=part.num_rows)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([part.column("lang").take(pa.array(row[at])), part.column("lang")]),
             pa.array(np.concatenate([keys.view(np.int64), np.zeros(part.num_rows, np.int64)])),
             pa.concat_arrays([spelled, pa.array([""] * part.num_rows, pa.string())]),
             pa.array(np.concatenate([np.bincount(index, minlength=len(keys)), total]))],
            ["lang", "id", "word", "n"])


def bitmap(ids: DataFrame) -> np.ndarray:
    """The column of ``ids`` as a bitmap over their upper bits, 2**BITMAP_BITS of them."""
    slot = F.shiftrightunsigned(F.col(ids.columns[0]), 64 - BITMAP_BITS)
    parts = (ids.select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(F.lit(32767)).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    out = np.zeros((1 << BITMAP_BITS - 15, 4096), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        out[part] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - BITMAP_BITS)
    return bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1


def _sequences(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The corpus as runs of frequent words' ids, with a zero wherever a phrase cannot go on."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, "text", SLICE_BYTES):
            _, _, _, ids, _, opens = _words(part)
            ids = np.where(_marked(shared.value, ids), ids, np.uint64(0))
            line = np.zeros(len(ids) + int(opens.sum()) + 2, np.uint64)
            line[np.arange(len(ids)) + np.cumsum(opens)] = ids
            alone = np.zeros(len(line), bool)
            alone[1:-1] = (line[:-2] == 0) & (line[2:] == 0)
            line[alone] = 0
            line = line[np.concatenate([[True], (line[1:] != 0) | (line[:-1] != 0)])]
            used, _, places = distinct(line)
            yield pa.RecordBatch.from_arrays([pa.array([used.tobytes()], pa.binary()),
                                              pa.array([places.astype(_place_type(len(used))).tobytes()], pa.binary())],
                                             ["ids", "places"])

    return docs.mapInArrow(run, "ids binary, places binary")


def _place_type(ids: int) -> type:
    return np.uint16 if ids <= 1 << 16 else np.uint32


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Each line as ids; it is kept as its distinct ids and a short number for each place."""
    for batch in batches:
        for ids, places in zip(batch.column("ids"), batch.column("places")):
            ids = np.frombuffer(ids.as_buffer(), np.uint64)
            yield ids[np.frombuffer(places.as_buffer(), _place_type(len(ids)))]


def _phrases(line: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``length`` words begin, and their keys: the sum of id * STEP**place."""
    size = max(len(line) - length + 1, 0)
    whole, keys, factor = np.ones(size, bool), np.zeros(size, np.uint64), np.uint64(1)
    for place in range(length):
        ids = line[place: place + size]
        whole &= ids != 0
        keys += ids * factor
        factor = np.uint64(int(factor) * int(STEP) % 2**64)
    at = np.flatnonzero(whole)
    return at, keys[at]


def _extend(lines: DataFrame, nodes: DataFrame, length: int, least: int, folder: str) -> DataFrame:
    """Phrases one word longer than ``nodes`` (key, ids, counts, lang) that occur ``least`` times."""
    shared = lines.sparkSession.sparkContext.broadcast(bitmap(nodes.select("key")))
    factor = np.uint64(pow(int(STEP), length, 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line in _lines(batches):
            at, prefix = _phrases(line, length)
            last = line[at + length]
            used = (last != 0) & _marked(shared.value, prefix)
            prefix, last = prefix[used], last[used]
            keys, first, index = distinct(prefix + last * factor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v.view(np.int64)) for v in (keys, prefix[first], last[first])]
                + [pa.array(np.bincount(index, minlength=len(keys)))], ["key", "prefix", "last", "n"])

    counted = (lines.mapInArrow(run, "key bigint, prefix bigint, last bigint, n bigint").groupBy("key")
               .agg(F.sum("n").alias("n"), F.min("prefix").alias("prefix"), F.min("last").alias("last"))
               .where(F.col("n") >= least))
    parents = nodes.withColumnRenamed("key", "prefix")
    grown = counted.join(parents, "prefix").select(
        "key", F.array_append("ids", F.col("last")).alias("ids"), F.array_append("counts", F.col("n")).alias("counts"), "lang")
    return staged(grown, folder)


def _neighbours(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Counts of the phrases under the wanted keys, and the least and greatest word on either side.

    No word, or a rare one, counts as both extremes, so it never looks like a constant neighbour.
    """
    shared = lines.sparkSession.sparkContext.broadcast(bitmap(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line in _lines(batches):
            for length in range(2, LONGEST):
                at, keys = _phrases(line, length)
                used = _marked(shared.value, keys)
                at, keys = at[used], keys[used]
                order = np.argsort(keys, kind="stable")
                at, keys = at[order], keys[order]
                if not len(keys):
                    continue
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                columns = [pa.array(keys[first].view(np.int64)), pa.array(np.diff(first, append=len(keys)))]
                for side in (line[at - 1], line[at + length]):
                    word = side.view(np.int64)
                    columns += [pa.array(np.minimum.reduceat(np.where(side == 0, LOWEST, word), first)),
                                pa.array(np.maximum.reduceat(np.where(side == 0, HIGHEST, word), first))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "left_min", "left_max", "right_min", "right_max"])

    found = lines.mapInArrow(run, "key bigint, n bigint, left_min bigint, left_max bigint, right_min bigint, right_max bigint")
    return found.groupBy("key").agg(
        F.sum("n").alias("n"),
        ((F.min("left_min") == F.max("left_max")) | (F.min("right_min") == F.max("right_max"))).alias("within"))


def _cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase once for each place it can be cut at, with the key of its second part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            words = ids.flatten().to_numpy().view(np.uint64)
            size = np.diff(ids.offsets.to_numpy())
            start = np.cumsum(size) - size
            for cut in range(1, LONGEST):
                rows = np.flatnonzero(size > cut)
                keys = np.zeros(len(rows), np.uint64)
                for place in range(LONGEST - 1, cut - 1, -1):
                    has = size[rows] > place
                    keys[has] = keys[has] * STEP + words[start[rows[has]] + place]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(rows)), pa.array(np.full(len(rows), cut)), pa.array(keys.view(np.int64))],
                    ["key", "cut", "rest"])

    return phrases.select("key", "ids").mapInArrow(run, "key bigint, cut bigint, rest bigint")


def _scored(lines: DataFrame, phrases: DataFrame, words: DataFrame, totals: DataFrame, folder: str) -> DataFrame:
    """Phrases with the parts and score of their worst cut, less those always inside a longer one."""
    cuts = staged(_cuts(phrases), f"{folder}/cuts")
    wanted = cuts.select("rest").unionByName(phrases.select(F.col("key").alias("rest")))
    seen = staged(_neighbours(lines, wanted), f"{folder}/seen")
    counts = seen.select("key", "n").unionByName(words.select(F.col("id").alias("key"), "n"))
    rests = cuts.join(counts.select(F.col("key").alias("rest"), F.col("n").alias("r")), "rest")
    parts = phrases.join(rests, "key").join(totals, "lang").select(
        "key", "lang", "ids", "cut", "r", "n", F.element_at("counts", F.col("cut").cast("int")).alias("l"),
        F.element_at("counts", -1).alias("a"))
    score = F.expr("1000 * cast(a as decimal(15,0)) * cast(n as decimal(17,0))"
                   " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    worst = (parts.groupBy("key", "lang", "ids", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
             .select("key", "lang", "ids", "a", "n", "worst.*"))
    inside = seen.where("within").select("key")
    longest = F.size("ids") == LONGEST           # nothing longer is looked for
    return staged(worst.where(longest).unionByName(worst.where(~longest).join(inside, "key", "left_anti")), f"{folder}/scored")


def _leading(rows: DataFrame, order: list, top: int) -> DataFrame:
    """The first ``top`` rows of each language, ranked; a large language is first cut down in parts."""
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("key"), F.lit(SALTS))).orderBy(*order)
    few = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def mine_phrases(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang), by score.

    Texts are lower-cased (A-Z) and cut at punctuation and line breaks; phrases stay within a
    piece.  A phrase occurs ``least`` times or more, and is left out if it always stands inside
    one same longer phrase.  Returns lang, rank, phrase, its count a, the counts l and r of the
    parts of its worst cut (the earliest of equal ones), n and score.  Equal scores are ordered
    by a, descending, then by phrase.  Repeated rows count as often as they stand there, a NULL
    or empty text has no words, a NULL lang is ``und``, an empty table gives an empty result and
    extra columns are ignored.
    """
    docs = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    folder = new_run_dir(docs.sparkSession, "collocations")
    counted = (docs.mapInArrow(_count_words, "lang string, id bigint, word string, n bigint")
               .groupBy("lang", "id", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("word") == "")))
    counted = staged(counted, f"{folder}/words")
    words, totals = counted.where("word <> ''"), counted.where("word = '' and n > 0").select("lang", "n")
    lines = staged(_sequences(docs, bitmap(words.select("id"))), f"{folder}/lines")
    bounds = words.join(totals.withColumnRenamed("n", "total"), "lang").select(
        "id", "lang", "n", F.expr("1000 * cast(total as decimal(17,0)) div n").alias("bound"))
    waiting = staged(bounds, f"{folder}/bounds")
    found, settled, reach, wave = None, None, least, 0
    while not waiting.isEmpty():
        reach, wave = reach * WAVE_RATIO, wave + 1
        nodes = waiting.where(F.col("n") < reach).select(
            F.col("id").alias("key"), F.array("id").alias("ids"), F.array("n").alias("counts"), "lang")
        grown = []
        for length in range(1, LONGEST):
            nodes = _extend(lines, nodes, length, least, f"{folder}/{wave}/{length + 1}")
            grown.append(nodes)
        phrases = grown[0].unionByName(grown[1]).unionByName(grown[2]).unionByName(grown[3])
        scored = _scored(lines, phrases, words, totals, f"{folder}/{wave}")
        found = scored if found is None else found.unionByName(scored)
        settled = staged(_leading(found, [F.desc("score")], top).where(F.col("rank") == top)
                         .select("lang", F.col("score").alias("enough")), f"{folder}/{wave}/settled")
        waiting = (waiting.where(F.col("n") >= reach).join(settled, "lang", "left")
                   .where("enough is null or bound >= enough").drop("enough"))
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")
    best = found.join(settled, "lang", "left").where("enough is null or score >= enough").drop("enough")
    spelled = (best.select("key", F.posexplode("ids").alias("place", "id")).join(words.select("id", "word"), "id")
               .groupBy("key").agg(F.array_join(F.array_sort(F.collect_list(F.struct("place", "word")))["word"], " ").alias("phrase")))
    ranked = _leading(best.join(spelled, "key"), [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of all documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
