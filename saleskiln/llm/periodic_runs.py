"""Find passages that repeat without a gap, and collapse each to one copy.

A run is a stretch of words with period q, three times as long or longer, that no neighbouring
word continues.  Its start and the word q further begin two equal strings that differ in the
word to their left and in the word that follows: a maximal pair.

* The suffixes of each text are sorted by prefix doubling; adjacent ones share the lengths
  (LCP) whose intervals form a tree.  The tree is built bottom-up.
* A node keeps the places of its string in text order, each in the class of its left word.
  When two nodes join at shared length s, places of both that become neighbours and are of
  different classes are a maximal pair.  If they lie at most s / 2 apart, their distance is the
  smallest period of the stretch, so the pair is a whole run and needs no extension.
* The smaller node is merged into the larger, so a text of n words takes n log n steps.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskiln.llm.ragged import gather, row_slices, span_hashes, utf8, word_spans

LEAST_WORDS = 24             # words of the shortest run
LEAST_COPIES = 3             # times a run's period fits into it
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _sorted_suffixes(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All word positions in suffix order, and the words each shares with the one before it.

    Suffixes end with their text, and those of different texts share nothing.
    """
    count = len(words)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][row]
    order = np.lexsort((words, row))
    fresh = np.ones(count, bool)
    fresh[1:] = (words[order[1:]] != words[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    rank = np.empty(count + 1, np.int64)
    rank[count] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
    levels, width = [rank.copy()], 1
    while True:
        # ranks are places in the order so far; only suffixes that share one are sorted further
        shared = np.bincount(rank[:count], minlength=count)[rank[:count]] > 1
        tied = np.flatnonzero(shared)
        if not len(tied):
            break
        after = np.minimum(tied + width, count)
        key = rank[tied] * (count + 1) + np.where(tied + width < end[tied], rank[after] + 1, 0)
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        group = rank[tied]
        places = np.arange(len(tied))
        opens = np.ones(len(tied), bool)
        opens[1:] = group[1:] != group[:-1]
        group_start = np.maximum.accumulate(np.where(opens, places, 0))
        opens[1:] = key[1:] != key[:-1]
        rank[tied] = group + np.maximum.accumulate(np.where(opens, places, 0)) - group_start
        levels.append(rank.copy())
        width *= 2
    order = np.empty(count, np.int64)
    order[rank[:count]] = np.arange(count)
    common = np.zeros(count, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        a, b = np.minimum(order[:-1] + common[1:], count), np.minimum(order[1:] + common[1:], count)
        common[1:] += (ranks[a] == ranks[b]).astype(np.int64) << level
    return order, common


def _join(one: list[int], other: list[int], shared: int, left: list[int],
          found: list[tuple[int, int, int]]) -> list[int]:
    """Merge the places of two nodes whose strings share ``shared`` words; add new runs to ``found``."""
    large, small = (one, other) if len(one) >= len(other) else (other, one)
    if 8 * len(small) > len(large):
        large += small
        large.sort()
    else:
        for place in small:
            insort(large, place)
    reach = shared // (LEAST_COPIES - 1)
    known = -1                                  # the place of ``small`` before this one
    for i, place in enumerate(small):
        at = bisect_left(large, place)
        around = []
        if at and large[at - 1] != known:
            around.append((large[at - 1], place))
        if at + 1 < len(large) and (i + 1 == len(small) or large[at + 1] != small[i + 1]):
            around.append((place, large[at + 1]))
        for a, b in around:
            if b - a <= reach and b - a + shared >= LEAST_WORDS and left[a] != left[b]:
                found.append((a, b - a + shared, b - a))
        known = place
    return large


def word_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs in texts given as word ids, as rows of (start, length, period), sorted.

    ``first`` holds the offsets of the texts within ``words``; starts count from there too.
    """
    if not len(words):
        return np.zeros((0, 3), np.int64)
    order, common = _sorted_suffixes(words, first)
    least = LEAST_WORDS * (LEAST_COPIES - 1) // LEAST_COPIES      # shared words of the shortest run
    deep = common >= least
    used = deep.copy()
    used[:-1] |= deep[1:]
    classes = np.unique(words, return_inverse=True)[1]
    left = np.full(len(words), -1)
    left[1:] = classes[:-1]
    left[first[:-1][np.diff(first) > 0]] = -1                     # no word before the first one
    left = left.tolist()
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, list[int]]] = []      # open nodes, each with the words it shares with the one below
    for place, shared in zip([*order[used].tolist(), 0], [*common[used].tolist(), 0]):
        while len(stack) > 1 and stack[-1][0] >= shared:
            depth, node = stack.pop()
            below, other = stack[-1]
            stack[-1] = (below, _join(other, node, depth, left, found))
        if shared < least:
            stack.clear()
        stack.append((shared, [place]))
    runs = np.array(found, np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
              runs: np.ndarray) -> pa.Array:
    """The words of each text, joined by spaces, less those after the first period of a run."""
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    size = ends[kept] - starts[kept] + 1
    text = np.append(data, np.uint8(32))[gather(starts[kept], size)]
    stops = np.cumsum(size)
    text[stops - 1] = 32
    words = np.searchsorted(kept, first)
    bounds = np.concatenate([[0], stops])[words]
    full = np.diff(words) > 0
    keep = np.ones(len(text), bool)
    keep[bounds[1:][full] - 1] = False           # no space after the last word of a text
    offsets = bounds - np.concatenate([[0], np.cumsum(full)])
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(text[keep])).cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs of every whole text of ``docs`` (doc_id, text), and the text with each run collapsed.

    Returns doc_id, n_words, runs (start, length and period in words, by start, then period) and
    collapsed, the words joined by single spaces without those that repeat a run's first period.
    Every input row gives one row: repeated rows repeat, a NULL or empty text has no runs and an
    empty collapsed text, a NULL doc_id stays NULL.  An empty table gives an empty result; extra
    columns are ignored.  Rows are handled where they lie, without a shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, "text"):
            data, offsets = utf8(part.column("text"))
            starts, ends, first = word_spans(data, offsets)
            runs = word_runs(span_hashes(data, starts, ends), first)
            row = np.searchsorted(first, runs[:, 0], "right") - 1
            fields = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - first[row]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                ["start", "length", "period"])
            cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(cuts), fields),
                 _collapse(data, starts, ends, first, runs)], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One line per document: its number of runs, its most repetitive run, and digests.

    The most repetitive run has the greatest length for its period; of equal ones the first,
    then the one of shorter period.  Its fields are NULL where a text has no run.
    """
    top = F.expr("""aggregate(runs, cast(null as struct<start:bigint, length:bigint, period:bigint>),
        (best, r) -> if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return find_runs(docs).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
