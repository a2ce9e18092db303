"""Joins against tables of ids, and connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged


BROADCAST_ROWS = 500_000     # rows of a few numbers each, some 30 MB in memory


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Mark a written table of ids for broadcast if its row count is low enough.

    A larger one is joined by shuffling both sides.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, root).

    ``links`` has columns a and b, in any order, repeated or not.  Each round ties every
    node's neighbours to the smallest of them, first the larger ones and then the smaller
    ones, which halves path lengths; rounds end when nothing changes.  A node with many
    links is reduced by partial minima, never gathered.  Rounds are written to the shared
    folder, so lost executors cost one round at most.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    edges = staged(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), f"{folder}/0")
    state, step = _fingerprint(edges), 0
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("v"), F.col("m").alias("u"))
                 .where("u <> v").distinct())
        lower = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(lower, "v").select(
            F.explode(F.array(F.struct(F.col("m").alias("a"), F.col("v").alias("b")),
                              F.struct(F.col("m").alias("a"), F.col("u").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        step += 1
        edges = staged(small, f"{folder}/{step}")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    nodes = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return nodes.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)
