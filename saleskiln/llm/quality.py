"""Quality rules for documents: counts on the text itself, and lines that a host repeats.

A line that many distinct documents of one source carry is boilerplate (menus, licence
notes, footers) and is removed.  Documents of which too little remains are rejected.  Identical
texts count as one document, so copies do not turn an article into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50    # of words in repeated three-word windows
MAX_LINE_DOCS = 10           # a line in more distinct documents of a source is boilerplate
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Runs without ASCII white space; no words for NULL or blank text."""
    trimmed = F.trim(text, F.lit(SPACES))
    return F.when(trimmed != "", F.split(trimmed, WORD_GAP)).otherwise(F.array().cast("array<string>"))


def _repeated_words(windows: Column, bits: Column) -> Column:
    """How many words lie in windows that occur twice or more.

    ``windows`` holds a hash per window in text order.  Hash and position are packed into one
    number, so that after one sort equal windows are neighbours.
    """
    packed = F.sort_array(F.transform(windows, lambda h, i: F.call_function(
        "shiftleft", F.call_function("shiftright", h, bits), bits).bitwiseOR(i.cast("long"))))

    def same(x: Column, other: Column) -> Column:
        return F.coalesce(F.call_function("shiftright", x.bitwiseXOR(other), bits) == 0, F.lit(False))

    def positions(all_: Column) -> Column:
        twice = F.filter(all_, lambda x, i: same(x, F.get(all_, i + 1)) | same(x, F.get(all_, i - 1)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask)))

    at = F.transform(F.array(packed), positions)[0]
    covered = F.transform(F.array(at), lambda p: F.aggregate(
        F.zip_with(p, F.slice(p, F.lit(2), F.greatest(F.size(p), F.lit(1))),
                   lambda x, y: F.least(F.lit(3), F.coalesce(y - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x))
    return covered[0]


def _repeats(word: Column) -> Column:
    """How many of the words lie in three-word windows that occur twice or more."""
    def count(window: Column) -> Column:
        bits = F.ceil(F.log2(F.size(window) + 1.0)).cast("int")
        return F.when(F.size(F.array_distinct(window)) < F.size(window), _repeated_words(window, bits)).otherwise(F.lit(0))

    windows = F.when(F.size(word) > 2, F.transform(
        F.slice(word, F.lit(1), F.size(word) - 2),
        lambda x, i: F.xxhash64(x, F.get(word, i + 1), F.get(word, i + 2)))).otherwise(F.array().cast("array<bigint>"))
    return F.transform(F.array(windows), count)[0].cast("long")


def _failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def _line_hash(line: Column) -> Column:
    return F.xxhash64("source", F.lower(F.trim(line, F.lit(SPACES))))


def _filled_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")


def _boilerplate(docs: DataFrame) -> DataFrame:
    """The hashes of the boilerplate lines of each distinct text (host, content) that has any."""
    lines = F.array_distinct(F.transform(_filled_lines(F.col("text")), _line_hash))
    unique = staged(docs.select("host", "content", lines.alias("lines")).groupBy("host", "content")
                    .agg(F.first("lines").alias("lines")), new_run_dir(docs.sparkSession, "quality"))
    each = unique.select("host", "content", F.explode("lines").alias("hash"))
    common = each.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") > MAX_LINE_DOCS).select("host", "hash")
    return each.join(common, ["host", "hash"]).groupBy("host", "content").agg(F.collect_list("hash").alias("common"))


def judge(docs: DataFrame) -> DataFrame:
    """Remove boilerplate lines from ``docs`` (doc_id, text, source) and apply the rules.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed
    of the whole text, kept, boilerplate_chars (removed) and clean_text (what remains), for
    every input row.  A document is kept if its text passes the rules, and what remains of it
    passes them too.  A NULL text has no words and fails; a NULL source is a source of its own;
    repeated rows are judged alike; an empty table gives an empty result.  Extra columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = docs.select("doc_id", "source", text.alias("text"), F.col("text").isNull().alias("missing")).withColumns(
        {"host": F.xxhash64("source"), "content": F.xxhash64("text")})
    symbols = F.lit(0).cast("long")
    for sign in SYMBOLS:
        symbols += F.octet_length("text") - F.octet_length(F.replace("text", F.lit(sign), F.lit("")))
    judged = plain.join(_boilerplate(plain), ["host", "content"], "left").withColumns(
        {"word": words(F.col("text")), "line": _filled_lines(F.col("text")), "all_lines": F.split("text", "\n")})
    cut = F.col("common").isNotNull()

    def removed(line: Column) -> Column:
        return F.array_contains("common", _line_hash(line))

    judged = judged.withColumns({
        "n_words": F.size("word").cast("long"), "n_repeat_words": _repeats(F.col("word")),
        "clean_text": F.when(cut, F.array_join(F.filter("all_lines", lambda x: ~removed(x)), "\n"))
        .when(~F.col("missing"), F.col("text")),
        "boilerplate_chars": F.when(cut, F.aggregate(F.filter("all_lines", removed), F.lit(0).cast("long"),
                                                     lambda n, x: n + F.length(x))).otherwise(F.lit(0).cast("long"))})
    judged = judged.withColumns({"base_failed": _failed(F.col("n_words"), F.col("n_repeat_words")),
                                 "left": F.when(cut, words(F.col("clean_text")))})
    depleted = F.when(cut, _failed(F.size("left"), _repeats(F.col("left")))).otherwise(F.lit(False))
    return judged.select(
        "doc_id", "n_words", F.length(F.array_join("word", "")).cast("long").alias("word_chars"),
        symbols.alias("n_symbols"), (F.size("line") - F.size(F.array_distinct("line"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "base_failed", (~F.col("base_failed") & ~depleted).alias("kept"), "boilerplate_chars", "clean_text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
