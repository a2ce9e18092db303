"""Identify the language of texts with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of four characters.  A text goes to the
language with the lowest cross-entropy per character, and is rejected where even that is
higher than for any calibration text of the language.  Only letters count: case is folded,
and anything between letters is one space.

The models are fitted on a bounded sample of labelled documents (``SAMPLE_DOCS`` a
language); their tables lie in sorted arrays of character hashes.  Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskiln.llm.components import broadcast_if_small
from saleskiln.llm.ragged import codepoints, gather, row_slices, utf8
from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged

ORDER = 4
SAMPLE_DOCS = 1500           # labelled documents used for each language, on average
CALIBRATION_SHARE = 5        # one in so many of them sets the rejection limits
LONG_TEXT = 200              # characters from which a text's cross-entropy is stable
LIMIT_MARGIN = 0.8           # bits a character above the highest calibration text
EVIDENCE = 40                # characters that the confidence counts at most
UNKNOWN = "und"
SLICE_BYTES = 1_000_000      # text scored at once; each character takes some 100 bytes then
FACTOR = np.uint64(0x9E3779B97F4A7C15)
CHAR_BITS = 21
_FOLD: list[np.ndarray] = []


def _fold() -> np.ndarray:
    """Lower-case letter of each code point, a space for all others."""
    if not _FOLD:
        table = np.full(0x110000, 32, np.uint32)
        for point in range(0x32400):
            char = chr(point)
            if char.isalpha():
                table[point] = ord(char.lower()[0])
        _FOLD.append(table)
    return _FOLD[0]


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of all texts, each after ``ORDER - 1`` spaces, and the row offsets."""
    points, offsets = codepoints(*utf8(texts))
    folded = _fold()[points]
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    opens = np.ones(len(folded), bool)
    opens[1:] = (folded[:-1] == 32) | (row[1:] != row[:-1])
    keep = (folded != 32) | ~opens       # one space after a letter, none before the first
    folded, row = folded[keep], row[keep]
    sizes = np.bincount(row, minlength=len(texts))
    padded = np.full(len(folded) + (ORDER - 1) * len(texts), 32, np.uint32)
    padded[np.arange(len(folded)) + (ORDER - 1) * (row + 1)] = folded
    return padded, np.concatenate([[0], np.cumsum(sizes + ORDER - 1)])


def positions(offsets: np.ndarray) -> np.ndarray:
    """Where the characters to predict lie, without the leading spaces."""
    return gather(offsets[:-1] + ORDER - 1, np.diff(offsets) - ORDER + 1)


def hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Hash of character sequences given as columns, first character first."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = total * FACTOR + column.astype(np.uint64) + np.uint64(1)
    return total


@dataclass
class Table:
    """Rows of one value per language, found by sorted hash."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return at, self.keys[at] == wanted


@dataclass
class Models:
    """Character models of all ``languages``; ``limits`` holds the rejection limits."""

    languages: list[str]
    grams: list[Table]             # log2 probability of the last character, by order
    contexts: list[Table | None]   # log2 weight that a context leaves to the shorter one
    limits: dict[str, tuple[float, float]] | None = None

    def log_probabilities(self, chars: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A row per position, a column per language."""
        out = np.zeros((len(at), len(self.languages)), np.float32)
        rest = np.arange(len(at))
        for order in range(ORDER, 0, -1):
            here = at[rest]
            wanted = hashes([chars[here - back] for back in range(order - 1, -1, -1)])
            row, hit = self.grams[order - 1].find(wanted)
            out[rest[hit]] += self.grams[order - 1].values[row[hit]]
            rest = rest[~hit]
            if not len(rest):
                return out
            if order > 1:
                here = at[rest]
                wanted = hashes([chars[here - back] for back in range(order - 1, 0, -1)])
                row, hit = self.contexts[order - 1].find(wanted)
                out[rest[hit]] += self.contexts[order - 1].values[row[hit]]
        out[rest] += -20.0               # a character that no sampled text has
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each text, and the characters counted."""
        chars, offsets = letters(texts)
        at = positions(offsets)
        sizes = np.diff(offsets) - ORDER + 1
        bits = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(sizes)
        if len(full):
            begins = (np.cumsum(sizes) - sizes)[full]
            bits[full] = -np.add.reduceat(self.log_probabilities(chars, at), begins, axis=0, dtype=np.float64)
        return bits, sizes


def kneser_ney(columns: list[np.ndarray], counts: np.ndarray, alphabet: int):
    """Interpolated Kneser-Ney over counts of character sequences, given as columns.

    Returns a function from character columns to the probability of the last one, and one
    to the weight that the context before it leaves to the next shorter context.
    """
    levels = []
    for order in range(len(columns), 0, -1):
        keys, first = np.unique(hashes(columns), return_index=True)
        columns, counts = [c[first] for c in columns], counts[first]
        once, twice = np.sum(counts == 1), np.sum(counts == 2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        context, index = np.unique(hashes(columns[:-1]) if order > 1 else np.zeros(len(keys), np.uint64),
                                   return_inverse=True)
        total = np.bincount(index, counts)
        weight = discount * np.bincount(index) / total
        levels.append((keys, (counts - discount) / total[index], context, weight))
        if order > 1:                    # shorter contexts count distinct predecessors
            shorter, first, counts = np.unique(hashes(columns[1:]), return_index=True, return_counts=True)
            columns = [c[first] for c in columns[1:]]
    levels.reverse()

    def value(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], missing)

    def weight_of(context: list[np.ndarray], order: int, size: int) -> np.ndarray:
        keys = hashes(context) if context else np.zeros(size, np.uint64)
        return value(levels[order - 1][2], levels[order - 1][3], keys, 1.0)

    def probability(gram: list[np.ndarray]) -> np.ndarray:
        if not gram:
            return np.float64(1 / alphabet)
        own = value(levels[len(gram) - 1][0], levels[len(gram) - 1][1], hashes(gram), 0.0)
        return own + weight_of(gram[:-1], len(gram), len(gram[0])) * probability(gram[1:])

    return probability, weight_of


def _gram_counts(sample: DataFrame) -> DataFrame:
    """Counts of four-character sequences of each language, as (lang, head, tail, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches, "text", SLICE_BYTES):
            langs = part.column("lang").dictionary_encode()
            chars, offsets = letters(part.column("text"))
            at = positions(offsets)
            lang = np.repeat(langs.indices.to_numpy(), np.diff(offsets) - ORDER + 1)
            c = chars.astype(np.int64)
            head, tail = c[at - 3] << CHAR_BITS | c[at - 2], c[at - 1] << CHAR_BITS | c[at]
            _, first, n = np.unique(hashes([lang, head, tail]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang[first])), pa.array(head[first]),
                 pa.array(tail[first]), pa.array(n)], ["lang", "head", "tail", "n"])

    partial = sample.select("lang", "text").mapInArrow(run, "lang string, head bigint, tail bigint, n bigint")
    return partial.groupBy("lang", "head", "tail").agg(F.sum("n").alias("n"))


def _fit(counts: pa.Table) -> Models:
    languages = sorted(set(counts["lang"].to_pylist()))
    lang = np.array(counts["lang"].to_pylist())
    head, tail, n = (counts[c].to_numpy() for c in ("head", "tail", "n"))
    low = (1 << CHAR_BITS) - 1
    columns = [head >> CHAR_BITS, head & low, tail >> CHAR_BITS, tail & low]
    alphabet = len(np.unique(columns[-1])) + 1
    fitted = [kneser_ney([c[lang == name] for c in columns], n[lang == name], alphabet) for name in languages]
    grams, contexts = [], []
    for order in range(1, ORDER + 1):
        last = columns[-order:]
        keys, first = np.unique(hashes(last), return_index=True)
        chosen = [c[first] for c in last]
        grams.append(Table(keys, np.log2(np.stack([p(chosen) for p, _ in fitted], 1)).astype(np.float32)))
        if order == 1:
            contexts.append(None)
            continue
        keys, first = np.unique(hashes(last[:-1]), return_index=True)
        chosen = [c[first] for c in last[:-1]]
        weights = np.stack([w(chosen, order, len(keys)) for _, w in fitted], 1)
        contexts.append(Table(keys, np.log2(np.maximum(weights, 1e-9)).astype(np.float32)))
    return Models(languages, grams, contexts)


def fit_models(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Models | None:
    """Fit and calibrate on (doc_id, text, lang); None where no text has both letters and label.

    The sample takes documents by a hash of their id, so it is the same on every run.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = broadcast_if_small(staged(usable.groupBy("lang").agg(F.count("*").alias("docs")),
                                      new_run_dir(labelled.sparkSession, "languages")))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("docs") < F.lit(sample_docs * float(1 << 30))
    sample = usable.join(sizes, "lang").where(draw)
    held = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_SHARE)) == 0
    counts = _gram_counts(sample.where(~held)).toArrow()
    if not counts.num_rows:
        return None
    models = _fit(counts)
    scored = identify(sample.where(held), models).where("characters > 0").withColumn(
        "excess", F.col("cross_entropy") * F.sqrt("characters"))
    long_ = F.col("characters") >= LONG_TEXT
    rows = scored.groupBy("lang_pred").agg(
        F.max(F.when(long_, F.col("cross_entropy"))).alias("top"),
        F.max(F.when(~long_, F.col("excess"))).alias("short")).collect()
    found = {r["lang_pred"]: (r["top"], r["short"]) for r in rows}
    widest = max([r["top"] for r in rows if r["top"]], default=8.0)
    models.limits = {}
    for name in models.languages:
        top, short = found.get(name, (None, None))
        models.limits[name] = ((top or widest) + LIMIT_MARGIN, max(short or 0.0, 8.0 * ORDER))
    return models


def identify(docs: DataFrame, models: Models | None) -> DataFrame:
    """Predict the language of every text of ``docs`` (doc_id, text, others kept).

    Adds lang_pred, score (0 to 1: confidence against the other languages), cross_entropy
    (bits a character), characters and accepted.  A text that is NULL or has no letter gets
    ``und``, score 0 and is not accepted; so does every text if ``models`` is None.  Input
    columns of the added names are replaced.
    """
    added = ["lang_pred", "score", "cross_entropy", "characters", "accepted"]
    kept = docs.drop(*added)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    schema += ", lang_pred string, score double, cross_entropy double, characters bigint, accepted boolean"
    shared = docs.sparkSession.sparkContext.broadcast(models)   # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in row_slices(batches, "text", SLICE_BYTES):
            n = part.num_rows
            name, score, entropy = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n)
            accepted, size = np.zeros(n, bool), np.zeros(n, np.int64)
            if known:
                bits, size = known.score(part.column("text"))
                best = np.argmin(bits, axis=1)
                least = bits[np.arange(n), best]
                length = np.maximum(size, 1)
                weight = np.minimum(1.0, EVIDENCE / length)
                entropy = least / length
                some = size > 0
                score = np.where(some, 1 / np.exp2((least[:, None] - bits) * weight[:, None]).sum(axis=1), 0.0)
                name[some] = np.array(known.languages, object)[best[some]]
                if known.limits:
                    top, short = np.array([known.limits[x] for x in known.languages]).T
                    limit = np.where(length >= LONG_TEXT, top[best], np.maximum(top[best], short[best] / np.sqrt(length)))
                    accepted = some & (entropy <= limit)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(name, pa.string()), pa.array(score), pa.array(entropy),
                 pa.array(size, pa.int64()), pa.array(accepted)], [*part.schema.names, *added])

    return kept.withColumn("text", F.col("text").cast("string")).mapInArrow(run, schema)


def _part_of_five(doc_id: str = "doc_id") -> F.Column:
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5))


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents the models may learn from: four of five ids, by checksum."""
    return docs.select("doc_id", "text", "lang").where(_part_of_five() != 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one id in five is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    models = fit_models(training_rows(docs))
    return identify(docs.select("doc_id", "text"), models).select(
        "doc_id", F.coalesce(_part_of_five() == 0, F.lit(False)).alias("held_out"),
        "lang_pred", "score", "accepted", "cross_entropy")
