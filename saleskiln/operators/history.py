"""Change capture: latest row per key (type 1) and version histories (type 2).

Both are written so that a hot key (one customer holding a third of all rows) never
lands whole in one task:

* ``latest_per_key`` is a grouped ``max`` of a struct.  Spark computes it partially on
  each map task before the shuffle, so every task ships at most one row per key.
* ``history`` first reduces the input to one row per key and sequence value with the
  same partial aggregation.  For date sequences a key then has at most one row per
  calendar day, however many lines it has, and only that reduced set is sorted per key.
  For nearly unique sequences ``slices`` cuts each key's rows into time slices that are
  sorted on their own and joined up through one summary row each.

Struct ordering compares fields left to right with NULL smallest, so the maximum picks
the greatest value with NULL last, which is the tie rule all histories use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "__START_AT"
END = "__END_AT"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns, compared in turn.

    ``values`` are carried from the winning row; list them in ``order`` too when they
    should break ties.  NULLs lose every comparison.
    """
    cols = list(order) + [c for c in values if c not in order]
    winner = df.groupBy(*keys).agg(F.max(F.struct(*cols)).alias("_win"))
    return winner.select(*keys, *[F.col("_win")[c].alias(c) for c in cols])


def history(df: DataFrame, keys: Sequence[str], sequence: str, stored: Sequence[str],
            track: Sequence[str] | None = None, slices: Column | None = None,
            start: str = START, end: str = END) -> DataFrame:
    """Type-2 history: a version opens at a key's first row and wherever a tracked
    column differs from the previous row in sequence order (NULL equals NULL).

    Rows with the same key and sequence count once, keeping the greatest stored
    columns, NULL last.  Equal consecutive rows merge; untracked stored columns take
    their value from the version's latest row.  ``start`` is the version's first
    sequence value, ``end`` the next version's start, NULL for the open version.

    ``slices`` is an expression that never falls as ``sequence`` rises, such as its
    minute; with it every stored column must be tracked and ``sequence`` not NULL.
    """
    keys = list(keys)
    stored = list(stored)
    tracked = list(track) if track is not None else stored
    untracked = [c for c in stored if c not in tracked]
    per_seq = (df.groupBy(*keys, sequence)
               .agg(F.max(F.struct(*tracked, *untracked)).alias("_v")))
    per_seq = per_seq.select(*keys, sequence,
                             *[F.col("_v")[c].alias(c) for c in tracked + untracked])
    state = F.struct(*tracked) if tracked else F.lit(True)

    if slices is not None:
        if untracked:
            raise ValueError(f"slices need every stored column tracked, but {untracked} are not")
        versions = _sliced_versions(per_seq.withColumn("_slice", slices), keys, sequence, state, end)
        return versions.select(*keys, *stored, F.col(sequence).alias(start), end)

    by_key = Window.partitionBy(*keys).orderBy(sequence)
    marked = per_seq.withColumn("_prev", F.lag(state).over(by_key))
    opened = marked.filter(F.col("_prev").isNull() | ~state.eqNullSafe(F.col("_prev")))

    if not untracked:
        out = opened.withColumn(end, F.lead(sequence).over(by_key))
        return out.select(*keys, *stored, F.col(sequence).alias(start), end)

    # Untracked columns: number the versions, then take each version's latest row.
    numbered = (marked.withColumn("_open", (F.col("_prev").isNull()
                                            | ~state.eqNullSafe(F.col("_prev"))).cast("int"))
                .withColumn("_vid", F.sum("_open").over(
                    by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    versions = (numbered.groupBy(*keys, "_vid")
                .agg(F.min(sequence).alias(start),
                     F.max(F.struct(sequence, *untracked)).alias("_last"),
                     F.first(state, ignorenulls=True).alias("_t")))
    by_start = Window.partitionBy(*keys).orderBy(start)
    out = versions.withColumn(end, F.lead(start).over(by_start))
    cols = {c: F.col("_t")[c] for c in tracked}
    cols.update({c: F.col("_last")[c] for c in untracked})
    return out.select(*keys, *[cols[c].alias(c) for c in stored], start, end)


def _sliced_versions(rows: DataFrame, keys: list[str], sequence: str, state: Column, end: str) -> DataFrame:
    """Rows that open a version, with its end, found slice by slice.

    Inside a slice a row is compared with the one before it.  A slice's first row is
    compared with the last row of the key's previous slice, and its last version ends
    where a later slice first opens one; both are read from one summary row per slice.
    """
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(sequence)
    rows = rows.withColumn("_state", state).withColumn("_prev", F.lag("_state").over(in_slice))
    first = F.col("_prev").isNull()
    changed = ~first & ~F.col("_state").eqNullSafe(F.col("_prev"))

    summary = rows.groupBy(*keys, "_slice").agg(
        F.min(sequence).alias("_first"), F.min(F.when(changed, F.col(sequence))).alias("_inner"),
        F.min_by("_state", sequence).alias("_first_state"), F.max_by("_state", sequence).alias("_last_state"))
    by_slice = Window.partitionBy(*keys).orderBy("_slice")
    # latest first, so that the frame grows row by row instead of being read anew for each
    later = Window.partitionBy(*keys).orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.lag("_last_state").over(by_slice)
    summary = (summary.withColumn("_first_opens", before.isNull() | ~F.col("_first_state").eqNullSafe(before))
               .withColumn("_opening", F.when(F.col("_first_opens"), F.col("_first")).otherwise(F.col("_inner")))
               .withColumn("_next", F.min("_opening").over(later))
               .select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_slice").alias("_of_slice"),
                       "_first_opens", "_next"))

    same = F.col("_slice") == F.col("_of_slice")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    opening = rows.filter(first | changed).withColumn("_follower", F.lead(sequence).over(in_slice))
    return (opening.join(summary, same).filter(F.col("_prev").isNotNull() | F.col("_first_opens"))
            .withColumn(end, F.coalesce("_follower", "_next")))


def current_rows(hist: DataFrame, end: str = END) -> DataFrame:
    return hist.filter(F.col(end).isNull())


def as_of(hist: DataFrame, t, start: str = START, end: str = END) -> DataFrame:
    """Versions valid at ``t``: started at or before it and not yet ended."""
    t = F.lit(t).cast(hist.schema[start].dataType) if not isinstance(t, Column) else t
    return hist.filter((F.col(start) <= t) & (F.col(end).isNull() | (F.col(end) > t)))


def hash_history(df: DataFrame, keys: Sequence[str], attrs: Sequence[str], ts: str,
                 tiebreak: Sequence[str], start: str = "effective_start_ts",
                 end: str = "effective_end_ts") -> DataFrame:
    """Type-2 history that opens a version whenever the SHA-256 hash of ``attrs``
    differs from the previous row's, ordered by ``ts`` then ``tiebreak`` then the
    attributes (ascending, NULL first).  Rows tied on ``ts`` are not merged, so a
    version can start and end at the same instant.  NULL attributes hash as the text
    ``NULL``; fields are joined with ``||``.

    Rows sharing a ``ts`` value (one landed file) form a bucket.  Changes inside a
    bucket are found with a window over (key, ts); the first row of a bucket is
    compared with the last row of the key's previous bucket through one summary row
    per bucket; each version's end is the start of the next version, found inside
    its bucket or, for a bucket's last version, in the next bucket that opens one.
    No task ever holds more than one bucket of one key, however many rows the key has.
    Rows without ``ts`` open no version, but the next bucket is compared with them.
    """
    keys = list(keys)

    def text(names):
        return F.concat_ws("||", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in names])

    # a struct is never NULL: joining on ts itself would drop its NULLs before one of the two
    # shuffles of the rows and not before the other, and only equal shuffles are done once
    df = df.withColumn("_bucket", F.struct(ts))
    bucket = [*keys, "_bucket"]
    order = [F.col(c).asc_nulls_first() for c in list(tiebreak) + list(attrs)]
    in_bucket = Window.partitionBy(*bucket).orderBy(*order)
    # texts and hashes are made after the window, so that they are neither shuffled nor sorted
    before = {f"_before_{a}": F.lag(a).over(in_bucket) for a in attrs}
    rows = df.withColumns({**before, "_pos": F.row_number().over(in_bucket)})
    differs = (F.col("_pos") > 1) & (text(attrs) != text(before))
    changed = rows.filter((F.col("_pos") == 1) | differs)
    # position of the next change inside the bucket, if any
    changed = changed.withColumn("_next_pos", F.lead("_pos").over(in_bucket))

    per_bucket = rows.withColumn("_h", F.unhex(F.sha2(text(attrs), 256))).groupBy(*bucket).agg(
        F.max(F.struct("_pos", "_h"))["_h"].alias("_last_h"),
        F.min(F.struct("_pos", "_h"))["_h"].alias("_first_h"),
        F.count_if(differs).alias("_inner"), F.max(ts).alias(ts))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_before", F.lag("_last_h").over(by_bucket))
    per_bucket = per_bucket.withColumn(
        "_first_opens", F.col("_before").isNull() | (F.col("_first_h") != F.col("_before")))
    per_bucket = per_bucket.withColumn(
        "_opens", F.col("_first_opens") | (F.col("_inner") > 0))
    # latest first, so that the frame grows row by row instead of being read anew for each
    later = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc())
    per_bucket = per_bucket.withColumn(
        "_next_ts", F.min(F.when(F.col("_opens"), F.col(ts))).over(
            later.rowsBetween(Window.unboundedPreceding, -1)))

    j = changed.join(per_bucket.select(*bucket, "_first_opens", "_next_ts"), bucket)
    kept = j.filter(F.col(ts).isNotNull() & ((F.col("_pos") > 1) | F.col("_first_opens")))
    out = kept.withColumn(end, F.when(F.col("_next_pos").isNotNull(), F.col(ts))
                          .otherwise(F.col("_next_ts")))
    return out.select(*keys, *attrs, F.col(ts).alias(start), end,
                      F.col(end).isNull().alias("is_current"))


def current_values(df: DataFrame, keys: Sequence[str], sequence: str,
                   stored: Sequence[str]) -> DataFrame:
    """The stored columns of each key's open version, without building the history.

    The open version of ``history(df, keys, sequence, stored)`` holds the values of the
    key's last row in sequence order (ties broken by the greatest stored columns), so one
    grouped maximum gives them; it combines map-side like ``latest_per_key``.
    """
    return latest_per_key(df, keys, [sequence, *stored]).select(*keys, *stored)
