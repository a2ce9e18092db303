"""Find the vectors with the largest inner product to each query vector, by one-bit codes.

All vectors are turned by one random rotation and kept as the signs of their components, one
bit each, with two numbers: the length, and how well the signs match the direction.  A query's
rotated components are rounded to eight bits, so its inner product with a vector is estimated
by counting common bits.  The match also bounds the error of the estimate.  Only vectors whose
upper bound reaches the best found so far are scored exactly, on the original components.

Equal vectors are searched for, and found, once; of their ids only those that can be among the
nearest are kept.  Vectors and queries meet in cells of bounded size, each of which returns a
few vectors for a query.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged

TOP = 20
CELL_NUMBERS = 1 << 20       # vector components on either side of a cell
QUERY_BITS = 8
ERROR_WIDTH = 3.0            # standard deviations of an estimate that its bounds leave room for
CHUNK = 1 << 20              # pairs, or components of pairs, handled at once

USABLE = """embedding is not null and exists(embedding, x -> x <> 0)
    and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"""


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors with ``size`` components, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits packed into 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, lengths and sign matches (1 where the signs give the exact direction)."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]) @ rotation(vectors.shape[1])
    return _words(turned > 0), length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(codes: np.ndarray, length: np.ndarray, match: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all queries with all codes, and the width of their bounds."""
    size = queries.shape[1]
    turned = queries @ rotation(size)
    low = turned.min(axis=1)
    step = np.maximum((turned.max(axis=1) - low) / (2**QUERY_BITS - 1), np.finfo(float).tiny)
    rounded = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
    common = np.zeros((len(queries), len(codes)), np.int32)
    for bit in range(QUERY_BITS):
        plane = _words(rounded >> bit & 1 == 1)
        for word in range(codes.shape[1]):
            common += np.bitwise_count(plane[:, word, None] & codes[None, :, word]).astype(np.int32) << bit
    ones = np.bitwise_count(codes).sum(axis=1)
    positive = low[:, None] * ones + step[:, None] * common
    total = (low * size + step * rounded.sum(axis=1))[:, None]
    scale = length / match
    spread = ERROR_WIDTH * np.sqrt(np.maximum(1 - match**2, 0) / max(size - 1, 1))
    width = np.linalg.norm(queries, axis=1)[:, None] * spread + step[:, None] * np.sqrt(size) / 2
    return scale * (2 * positive - total) / np.sqrt(size), scale * width


def _exact(vectors: np.ndarray, queries: np.ndarray, at: np.ndarray, query: np.ndarray) -> np.ndarray:
    out = np.empty(len(at))
    rows = max(1, CHUNK // vectors.shape[1])
    for start in range(0, len(at), rows):
        part = slice(start, start + rows)
        out[part] = (vectors[at[part]] * queries[query[part]]).sum(axis=1)
    return out


def search(vectors: np.ndarray, codes: np.ndarray, length: np.ndarray, match: np.ndarray, order: np.ndarray,
           queries: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` best vectors of each query as (query, vector, score); ties go to smaller ``order``."""
    found = []
    many = max(1, CHUNK // 8192)
    for first in range(0, len(queries), many):
        asked = queries[first: first + many]
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        reach = np.full(len(asked), -np.inf)          # score that a vector must be able to reach
        for start in range(0, len(vectors), 8192):
            part = slice(start, start + 8192)
            guess, width = estimate(codes[part], length[part], match[part], asked)
            if guess.shape[1] > top:
                reach = np.maximum(reach, np.partition(guess - width, -top, axis=1)[:, -top])
            query, at = np.nonzero(guess + width >= reach[:, None])
            score = _exact(vectors[part], asked, at, query)
            query, at, score = (np.concatenate(pair) for pair in zip(best, (query, at + start, score)))
            ranked = np.lexsort((order[at], -score, query))
            query, at, score = query[ranked], at[ranked], score[ranked]
            opens = np.searchsorted(query, np.arange(len(asked) + 1))
            place = np.arange(len(query)) - opens[query]
            last = place == top - 1
            reach[query[last]] = np.maximum(reach[query[last]], score[last])
            best = tuple(v[place < top] for v in (query, at, score))
        found.append((best[0] + first, *best[1:]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _matrix(table: pa.Table) -> np.ndarray:
    return table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _part(seed: int, parts: int) -> Column:
    return F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(parts).cast("long"))


def _every_part(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))


def _index(distinct: DataFrame, folder: str) -> DataFrame:
    """Add the code, length and sign match of each vector."""
    def run(table: pa.Table) -> pa.Table:
        codes, length, match = encode(_matrix(table))
        table = table.append_column("code", pa.array([c.tobytes() for c in codes], pa.binary()))
        return table.append_column("norm", pa.array(length)).append_column("match", pa.array(match))

    schema = "key bigint, embedding array<double>, least bigint, asked boolean, size int, part bigint"
    return staged(distinct.groupBy("size", "part").applyInArrow(run, f"{schema}, code binary, norm double, match double"), folder)


def _cell(top: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not (vectors.num_rows and queries.num_rows):
            query, at, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        else:
            codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint64).reshape(vectors.num_rows, -1)
            query, at, score = search(_matrix(vectors), codes, vectors["norm"].to_numpy(), vectors["match"].to_numpy(),
                                      vectors["least"].to_numpy(), _matrix(queries), top)
        return pa.table({"query": queries["key"].to_numpy()[query], "key": vectors["key"].to_numpy()[at], "score": score})
    return run


def _answers(rows: DataFrame, distinct: DataFrame, found: DataFrame, top: int) -> DataFrame:
    """Give every asked row its nearest ids, from the vectors ``found`` for its own vector."""
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    few = (rows.withColumn("place", F.row_number().over(copies)).where(F.col("place") <= top + 1)
           .join(distinct.select("embedding", "key"), "embedding").select("key", "vec_id"))
    listed = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = (found.select("query", "key", "score").join(few, "key")
            .withColumn("place", F.row_number().over(listed)).where(F.col("place") <= top + 1)
            .groupBy("query").agg(F.array_sort(F.collect_list(
                F.struct("place", "vec_id", "score", (F.col("key") == F.col("query")).alias("own")))).alias("near")))
    asked = rows.where("asked").join(distinct.select("embedding", F.col("key").alias("query")), "embedding")
    itself = F.expr("array_position(transform(near, v -> v.own and v.vec_id = query_id), true)")
    others = F.filter("near", lambda v: v["place"] != F.col("itself"))
    return (asked.select("query", F.col("vec_id").alias("query_id")).join(near, "query").withColumn("itself", itself)
            .select("query_id", F.posexplode(F.slice(others, 1, top)).alias("rank", "v"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "v.vec_id", "v.score"))


def find_nearest(vectors: DataFrame, asked: Column, top: int = TOP) -> DataFrame:
    """The ``top`` nearest of ``vectors`` (vec_id, embedding) to each of its rows where ``asked`` holds.

    Nearness is the inner product.  Returns query_id, rank (from 1), vec_id and score, nearest
    first, ties to the smaller vec_id; all others where there are fewer than ``top``.  A row is
    never its own neighbour, but repeated rows are neighbours of each other, and each is
    answered.  Rows without a vec_id, and vectors that are NULL, zero or hold a NULL or
    non-finite component, take no part.  Vectors meet only those of as many components.  An
    empty table gives an empty result; extra columns are ignored.
    """
    folder = new_run_dir(vectors.sparkSession, "nearest")
    rows = staged(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                                 F.coalesce(asked, F.lit(False)).alias("asked"))
                  .where("vec_id is not null").where(USABLE), f"{folder}/rows")
    # one row for equal vectors
    distinct = rows.groupBy("embedding").agg(F.min("vec_id").alias("least"), F.max("asked").alias("asked"))
    distinct = staged(distinct.select(F.monotonically_increasing_id().alias("key"), "embedding", "least", "asked",
                                      F.size("embedding").alias("size")), f"{folder}/distinct")
    total, queries = distinct.agg(F.sum("size"), F.sum(F.when(F.col("asked"), F.col("size")))).first()
    parts, query_parts = (1 + (numbers or 0) // CELL_NUMBERS for numbers in (total, queries))
    index = _index(distinct.withColumn("part", _part(1, parts)), f"{folder}/index")
    left = index.withColumn("query_part", _every_part(query_parts))
    right = index.where("asked").select("key", "embedding", "size", _part(2, query_parts).alias("query_part"),
                                        _every_part(parts).alias("part"))
    cell = ["size", "part", "query_part"]
    found = (left.groupBy(*cell).cogroup(right.groupBy(*cell))
             .applyInArrow(_cell(top + 1), "query bigint, key bigint, score double"))
    found = found.join(distinct.select("key", "least"), "key")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "least")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= top + 1)
    return _answers(rows, distinct, found, top)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one, by id."""
    return find_nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
