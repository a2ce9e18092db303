"""Row builders and plain-Python references that the tests compare operators with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text, fold=False):
    text = text or ""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text) if fold else text)


def docs_of(spark, rows):
    """Documents from (doc_id, text) pairs, in two partitions."""
    full = [(i, t, "en", "host", len(t or "")) for i, t in rows]
    return spark.createDataFrame(full, DOCS).repartition(2)


def with_clashes(docs, *names):
    """The same rows with extra columns under names the operators use themselves."""
    return docs.withColumns({name: F.lit("x") for name in names})


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def linked_groups(rows, percent=80):
    """Brute force over all pairs: (doc_id, shingles, smallest doc_id of the group, links) of each row."""
    sets = []
    for _, text in rows:
        w = words(text, fold=True)
        sets.append({tuple(w[k: k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(rows)))
    links = [0] * len(rows)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
                links[i] += 1
                links[j] += 1
    least = defaultdict(list)
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[find(k)].append(i)
    return Counter((i, len(sets[k]), min(least[find(k)], default=None) if sets[k] else i, links[k])
                   for k, (i, _) in enumerate(rows))
