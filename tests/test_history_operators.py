"""History operators against plain single-window versions, on built and landed rows."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from saleskiln.operators import history as H
from tests.conftest import rows_of_spark


def naive_hash_history(df, keys, attrs, ts, tiebreak):
    h = F.sha2(F.concat_ws("||", *[F.coalesce(F.col(a).cast("string"), F.lit("NULL")) for a in attrs]), 256)
    order = [F.col(ts)] + [F.col(c).asc_nulls_first() for c in list(tiebreak) + list(attrs)]
    w = Window.partitionBy(*keys).orderBy(*order)
    x = df.withColumn("_h", h).withColumn("_p", F.lag("_h").over(w))
    x = x.filter(F.col("_p").isNull() | (F.col("_p") != F.col("_h")))
    x = x.withColumn("effective_end_ts", F.lead(ts).over(w))
    return x.select(*keys, *attrs, F.col(ts).alias("effective_start_ts"), "effective_end_ts",
                    F.col("effective_end_ts").isNull().alias("is_current"))


def naive_history(df, keys, seq, stored):
    per = df.groupBy(*keys, seq).agg(F.max(F.struct(*stored)).alias("v")).select(
        *keys, seq, *[F.col("v")[c].alias(c) for c in stored])
    w = Window.partitionBy(*keys).orderBy(seq)
    s = F.struct(*stored)
    x = per.withColumn("_p", F.lag(s).over(w)).filter(F.col("_p").isNull() | ~s.eqNullSafe(F.col("_p")))
    x = x.withColumn(H.END, F.lead(seq).over(w))
    return x.select(*keys, *stored, F.col(seq).alias(H.START), H.END)


def same(a, b):
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


def test_hash_history_on_built_rows(spark):
    # made-up rows: ties in one file, a revert across files, a file equal to the last one
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [("k", t[0], 1, "a"), ("k", t[0], 2, "b"), ("k", t[0], 3, "b"),
            ("k", t[1], 1, "b"), ("k", t[1], 2, "b"),
            ("k", t[2], 1, "a"), ("k", t[3], 1, None), ("k", t[3], 2, "a"),
            ("j", t[0], 1, None), ("j", t[4], 1, None)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, tid int, attr string")
    same(H.hash_history(df, ["key"], ["attr"], "ts", ["tid"]),
         naive_hash_history(df, ["key"], ["attr"], "ts", ["tid"]))


def test_sliced_history_joins_slices(spark):
    # made-up change events in slices of ten: equal across slices, changes at and inside edges, NULLs
    rows = [("k", 1, "a"), ("k", 9, "a"), ("k", 10, "a"), ("k", 15, "b"), ("k", 20, "b"), ("k", 31, "b"),
            ("k", 40, "a"), ("k", 41, None), ("k", 55, None), (None, 3, "a"), (None, 12, "a"), (None, 25, "c")]
    df = spark.createDataFrame(rows, "key string, seq int, value string")
    got = H.history(df, ["key"], "seq", ["value"], slices=F.floor(F.col("seq") / 10))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        ("k", "a", 1, 15), ("k", "b", 15, 40), ("k", "a", 40, 41), ("k", None, 41, None),
        (None, "a", 3, 25), (None, "c", 25, None)], key=repr)


def test_history_change_and_revert_and_late_rows(spark):
    # made-up change events: repeat then change, a late revert, a tie, NULL values
    rows = [(1, 1, "a"), (1, 3, "a"), (1, 5, "b"), (1, 2, "c"),
            (2, 1, "x"), (2, 1, "y"),
            (3, 1, "a"), (3, 2, None), (3, 3, None)]
    df = spark.createDataFrame(rows, "key int, seq int, value string")
    got = sorted((tuple(r) for r in H.history(df, ["key"], "seq", ["value"]).collect()), key=repr)
    assert got == sorted([(1, "a", 1, 2), (1, "a", 3, 5), (1, "b", 5, None), (1, "c", 2, 3),
                          (2, "y", 1, None), (3, None, 2, None), (3, "a", 1, 2)], key=repr)
    latest = sorted((tuple(r) for r in H.latest_per_key(df, ["key"], ["seq", "value"]).collect()),
                    key=repr)
    assert latest == sorted([(1, 5, "b"), (2, 1, "y"), (3, 3, None)], key=repr)


def test_tracked_history_takes_latest_untracked_value(spark):
    # made-up rows: only `t` opens versions; `u` is taken from each version's latest row
    rows = [("k", 1, "a", "u1"), ("k", 2, "a", "u2"), ("k", 3, "b", "u3"), ("k", 4, "b", "u4")]
    df = spark.createDataFrame(rows, "key string, seq int, t string, u string")
    got = sorted((tuple(r) for r in H.history(df, ["key"], "seq", ["t", "u"], track=["t"]).collect()),
                 key=repr)
    assert got == [("k", "a", "u2", 1, 3), ("k", "b", "u4", 3, None)]


def test_number_rows_is_gap_free_in_global_order(spark):
    from saleskiln.operators.numbering import number_rows
    # made-up pairs with repeats of the ordering columns' prefixes and NULLs
    rows = [(f"s{i % 7}", None if i % 11 == 0 else f"c{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "state string, city string").distinct()
    got = [tuple(r) for r in number_rows(df, ["state", "city"], "n", partitions=7)
           .orderBy("n").select("n", "state", "city").collect()]
    expected = sorted({(s, c) for s, c in rows}, key=lambda x: (x[0], "" if x[1] is None else "\x01" + x[1]))
    assert [g[0] for g in got] == list(range(1, len(expected) + 1))
    assert [(g[1], g[2]) for g in got] == expected


def test_hash_history_shuffles_no_hashes(spark):
    rows = spark.createDataFrame([("a", "x", 1, 1), ("a", "y", 1, 2)], "k string, v string, ts long, id long")
    plan = H.hash_history(rows, ["k"], ["v"], "ts", ["id"])._jdf.queryExecution().optimizedPlan().toString()
    below_windows = plan[plan.rindex("Window ["):].split("\n", 1)[1]
    assert "sha2(" in plan and "sha2(" not in below_windows


def test_hash_history_shuffles_rows_once(spark):
    # made-up rows; the first has no time and opens no version, but its value is not a change later
    t = [dt.datetime(2024, 1, d) for d in (1, 2)]
    rows = spark.createDataFrame([("a", 1, "x", None), ("a", 2, "x", t[0]), ("a", 3, "y", t[1])],
                                 "k string, id long, v string, ts timestamp")
    versions = H.hash_history(rows, ["k"], ["v"], "ts", ["id"])
    assert [(r["v"], r["effective_end_ts"], r["is_current"]) for r in versions.collect()] == [("y", None, True)]
    assert "ReusedExchange" in versions._jdf.queryExecution().executedPlan().toString()
