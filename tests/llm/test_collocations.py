"""Phrases against counting every phrase of every length."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from saleskiln.llm import collocations
from saleskiln.llm.collocations import mine_phrases
from tests.llm.helpers import rows_of

SCHEMA = "text string, lang string, key string, score string, word string"


def all_phrases(rows, top, least):
    """Count everything, cut everywhere, drop what a longer phrase always holds, then sort."""
    out = []
    for lang in {r[1] or "und" for r in rows}:
        pieces = []
        for text, of in rows:
            if (of or "und") == lang:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                pieces += [re.findall(r"[^ \t]+", p) for p in re.split(r"[.,;:!?\n-\r]", text)]
        f = Counter(tuple(p[i: i + m]) for p in pieces for m in range(1, 6) for i in range(len(p) - m + 1))
        n = sum(map(len, pieces))
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i: i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                if a >= f[p[i: i + m]]}
        lines = []
        for p, a in often.items():
            if p not in gone:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                lines.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(lines)[:top], 1)]
    return Counter(out)


def made_up_rows(seed):
    """Texts of frequent and rare letters with set phrases, in three languages."""
    pick = random.Random(seed)
    letters, odds = list("abcdefghijklmnop"), [2.0 ** -k for k in range(16)]
    fixed = ["of the X", "é ü é ü", "q r s t u v", "a a a", "h i, j k"]
    rows = []
    for _ in range(300):
        parts = []
        for _ in range(pick.randint(0, 12)):
            parts += pick.choices(letters, odds, k=pick.randint(1, 6))
            parts.append(pick.choice(fixed) + pick.choice(["", "", ".", "\n", "\t"]))
        rows.append((" ".join(parts), pick.choice(["en", "en", "de", None])))
    return rows + [(None, "en"), ("", "fr"), ("x" * 50, "es"), rows[0], rows[0]]


def test_phrases_equal_full_count(spark, monkeypatch):
    rows = made_up_rows(3)
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    monkeypatch.setattr(collocations, "WAVE_RATIO", 3)      # several waves, of which the last are pruned
    for top, least in ((30, 12), (5000, 4)):
        assert rows_of(mine_phrases(docs, top, least)) == all_phrases(rows, top, least)
    assert mine_phrases(docs.limit(0)).count() == 0
    assert mine_phrases(docs.withColumn("text", F.lit(None))).count() == 0


def test_words_spelled_like_languages(spark):
    """The word "es" in German and the word "de" in Spanish are two words."""
    rows = [("es es es es. de x", "de"), ("de de de de. es x", "es")] * 5
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    assert rows_of(mine_phrases(docs, 30, 4)) == all_phrases(rows, 30, 4)
