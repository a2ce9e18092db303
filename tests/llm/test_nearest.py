"""Nearest vectors against scoring every pair."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleskiln.llm import nearest
from saleskiln.llm.nearest import encode, estimate, find_nearest

SCHEMA = "vec_id long, embedding array<float>, key string, part string"


def all_pairs(rows, top):
    """Every other usable row of the same length, by inner product, then id."""
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = []
    for at, (i, v) in enumerate(usable):
        if i % 20 == 0:
            near = sorted((-(v * w).sum(), j) for k, (j, w) in enumerate(usable) if k != at and len(w) == len(v))
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(near[:top], 1)]
    return sorted(out)


def made_up_vectors(size, count):
    """Vectors around ten centres, with copies of some and rows that take no part."""
    draw = np.random.default_rng(size)
    centres = draw.standard_normal((10, size))
    rows = [(i, (centres[i % 10] + draw.standard_normal(size) * .7).astype(np.float32).tolist()) for i in range(count)]
    same = rows[40][1]
    rows += [(1000 + i, same) for i in range(60)] + [rows[20], rows[20]]
    return rows + [(2000, None), (2020, [0.0] * size), (2040, [float("nan")] * size), (2060, [None] * size),
                   (2080, [float("inf")] * size), (2100, []), (None, same), (2120, [1.0, 2.0]), (2140, [1.0, 2.0]), (2160, [3.0])]


@pytest.mark.parametrize("cell_numbers", [1 << 20, 9000])
def test_neighbours_equal_all_pairs(spark, monkeypatch, cell_numbers):
    monkeypatch.setattr(nearest, "CELL_NUMBERS", cell_numbers)
    rows = made_up_vectors(48, 800)
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in find_nearest(vectors, F.col("vec_id") % 20 == 0, 7).collect())
    want = all_pairs(rows, 7)
    assert len(got) == len(want)
    # estimates may rarely miss a vector, never score one wrongly
    assert (Counter(r[:3] for r in got) & Counter(r[:3] for r in want)).total() > 0.98 * len(want)
    scores = {(i, j): s for i, _, j, s in all_pairs(rows, len(rows))}
    assert all(s == pytest.approx(scores[i, j], rel=1e-12) for i, _, j, s in got)
    assert find_nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_estimates_lie_within_their_bounds():
    draw = np.random.default_rng(1)
    for size in (1, 2, 64, 100):
        vectors, queries = draw.standard_normal((500, size)) * 3, draw.standard_normal((40, size))
        guess, width = estimate(*encode(vectors), queries)
        assert (np.abs(guess - queries @ vectors.T) <= width + 1e-9).mean() > 0.98
