"""Runs of repeated words against a search over all periods and starts."""

import random

import numpy as np

from saleskiln.llm.periodic_runs import find_runs, run_digests, word_runs
from tests.llm.helpers import docs_of, with_clashes, words


def runs_by_period(text):
    """Every maximal stretch of each period, smallest period first."""
    found = {}
    for q in range(1, len(text) // 3 + 1):
        i = 0
        while i + q < len(text):
            j = i
            while j + q < len(text) and text[j] == text[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_words(pick):
    """Random letters with repeated passages, some nested, some changed at one place."""
    text = pick.choices("abcd", k=pick.randint(0, 40))
    for _ in range(pick.randint(0, 4)):
        unit = pick.choices("ab" if pick.random() < .5 else "abcdefgh", k=pick.randint(1, 14))
        if pick.random() < .3:
            unit = unit * 3 + pick.choices("xyz", k=2)
        part = (unit * 12)[: pick.randint(1, 12 * len(unit))]
        if part and pick.random() < .3:
            part[pick.randrange(len(part))] = "q"
        text += part + pick.choices("abcd", k=pick.randint(0, 5))
    return text


def test_runs_equal_search_over_all_periods():
    pick = random.Random(5)
    texts = [made_up_words(pick) for _ in range(600)] + [["a"] * 5000, ["a", "b"] * 700]
    first = np.cumsum([0, *map(len, texts)])
    ids = np.array([ord(w) for text in texts for w in text], np.uint64)
    runs = word_runs(ids, first)
    want = [(start + first[k], length, q) for k, text in enumerate(texts) for start, length, q in runs_by_period(text)]
    assert [tuple(r) for r in runs.tolist()] == want
    assert len(want) > 500


def test_texts_are_collapsed(spark):
    pick = random.Random(6)
    rows = [(i, " ".join(made_up_words(pick))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, " \n"), (73, "é\tü " * 30), (73, "é\tü " * 30), (None, "one")]
    docs = with_clashes(docs_of(spark, rows), "runs", "n_words", "collapsed", "top", "start")
    got = sorted((str(r["doc_id"]), r["collapsed"], [tuple(x) for x in r["runs"]]) for r in find_runs(docs).collect())
    want = []
    for i, text in rows:
        text = words(text)
        runs = runs_by_period(text)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        want.append((str(i), " ".join(w for k, w in enumerate(text) if k not in gone), runs))
    assert got == sorted(want)
    assert find_runs(docs.limit(0)).count() == 0


def test_most_repetitive_run(spark):
    # 30 words of period 1; 9 copies of three words; a tie between two runs of equal exponent
    text = " ".join(["a"] * 24 + ["x"] + ["b"] * 30 + ["y"] + ["c", "d", "e"] * 9 + ["z"] + ["f"] * 30)
    rows = run_digests(docs_of(spark, [(1, text), (2, "none")])).orderBy("doc_id").collect()
    assert rows[0][:6] == (1, 4, 25, 30, 1, 30000)
    assert rows[1][:6] == (2, 0, None, None, None, None)
    assert rows[1]["runs_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
