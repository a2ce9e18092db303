"""Find benchmark items inside documents.

Documents are read as windows of an item's length.  A window that holds an item to the
wanted similarity shares at least one five-word shingle with it, so windows are laid where
such a shingle occurs, aligned with the item; nothing similar enough is passed over.  Each
window gets a 64-bit SimHash over its words.  Fingerprints are cut into one block more than
the largest distance allowed, so any two within that distance agree in a block; those pairs
are the candidates.  Their similarity is then computed exactly, over five-word shingles
weighted by their length, since long words say more than short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskiln.llm.quality import words
from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_DISTANCE = 15            # bits in which fingerprints of similar windows may differ
BLOCKS = MAX_DISTANCE + 1    # four bits each
BROADCAST_BYTES = 32 << 20   # benchmark text up to which its shingles are sent to every task


def _shingles(word: str | Column) -> Column:
    """Hash of the five words from each position; one of all words where there are fewer."""
    word = F.col(word) if isinstance(word, str) else word
    count = F.size(word)
    some = F.slice(word, F.lit(1), F.greatest(count - SHINGLE_WORDS + 1, F.least(count, F.lit(1))))
    return F.transform(some, lambda x, i: F.xxhash64(x, *(F.get(word, i + k) for k in range(1, SHINGLE_WORDS))))


def _weighted(word: Column) -> Column:
    """The set of shingles with their weights."""
    count = F.size(word)
    some = F.slice(word, F.lit(1), F.greatest(count - SHINGLE_WORDS + 1, F.least(count, F.lit(1))))

    def shingle(first: Column, i: Column) -> Column:
        text = F.array_join(F.slice(word, i + 1, F.lit(SHINGLE_WORDS)), " ")
        return F.struct(F.xxhash64(text).alias("hash"), F.length(text).cast("long").alias("weight"))

    return F.array_distinct(F.transform(some, shingle))


def _total(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, x: total + x["weight"])


def _simhash(word: Column) -> Column:
    """64 bits: each is the majority of that bit among the words' hashes."""
    def fingerprint(hashes: Column) -> Column:
        def bit(at: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, at).cast("int"))
            one = F.call_function("shiftleft", F.lit(1).cast("long"), at)
            return F.when(2 * ones > F.size(hashes), one).otherwise(F.lit(0).cast("long"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda x, at: x.bitwiseOR(bit(at)))

    return F.transform(F.array(F.transform(word, lambda x: F.xxhash64(x))), fingerprint)[0]


def _blocks(simhash: str) -> Column:
    """The fingerprint's blocks, each with its place."""
    width = 64 // BLOCKS
    return F.explode(F.array(*(
        F.shiftrightunsigned(simhash, width * k).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(k << width)
        for k in range(BLOCKS))))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that ``docs`` (doc_id, text) contain.

    ``benchmark`` has item_id and text.  Returns doc_id, item_id, first_word (where the item
    starts in the document, counted from 0) and similarity, a row per document row and item,
    with the best of its windows; ties go to the earliest.  NULL and empty texts contain
    nothing, repeated rows repeat their finds, an item shorter than five words is found as
    a whole where a text equals it.  Extra columns are ignored.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    items = staged(
        benchmark.select("item_id", words(F.lower("text")).alias("item_words")).where(F.size("item_words") > 0)
        .select("item_id", "item_words", F.size("item_words").alias("length"),
                _simhash(F.col("item_words")).alias("item_hash")), new_run_dir(spark, "benchmark"))

    def bounded(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if size <= BROADCAST_BYTES else table

    anchors = (items.select("length", F.posexplode(_shingles("item_words")).alias("shift", "shingle"))
               .distinct())
    read = docs.select("doc_id", words(F.lower(F.col("text").cast("string"))).alias("word"),
                       F.monotonically_increasing_id().alias("row"))
    start = F.greatest(F.col("at") - F.col("shift"), F.lit(0))
    windows = (read.select("doc_id", "row", "word", F.posexplode(_shingles("word")).alias("at", "shingle"))
               .join(bounded(anchors), "shingle")
               .select("doc_id", "row", start.alias("first_word"), "length",
                       F.slice("word", start + 1, F.col("length")).alias("window")))
    laid = staged(windows, new_run_dir(spark, "windows")).dropDuplicates(["row", "first_word", "length"])
    hashed = laid.withColumn("simhash", _simhash(F.col("window")))
    near = (hashed.withColumn("block", _blocks("simhash"))
            .join(bounded(items.withColumn("block", _blocks("item_hash"))), ["length", "block"])
            .where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_hash"))) <= MAX_DISTANCE)
            .dropDuplicates(["row", "first_word", "item_id"]))
    compared = near.withColumns({"a": _weighted(F.col("window")), "b": _weighted(F.col("item_words"))}).withColumn(
        "common", _total(F.array_intersect("a", "b")))
    found = compared.withColumn("similarity", F.col("common") / (_total(F.col("a")) + _total(F.col("b")) - F.col("common")))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back")))
    return (found.where(F.col("similarity") >= MIN_SIMILARITY)
            .groupBy("row", "item_id").agg(F.first("doc_id").alias("doc_id"), best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.similarity"))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
