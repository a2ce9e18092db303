"""Language identification and text scores: held-out accuracy, exact counts, odd rows."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from saleskiln.llm.language_id import fit_models, identify
from saleskiln.llm.language_model import PRIORS, SPELLING_SHARE, score_texts, train
from saleskiln.llm.ngram_trie import EliasFano, NgramTrie, WordTrie
from tests.llm.helpers import docs_of, with_clashes, words


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    models = fit_models(docs.where(~held))
    judged = identify(docs.where(held), models).cache()
    assert judged.where(F.col("lang") == F.col("lang_pred")).count() >= 0.98 * judged.count()
    assert judged.where("accepted").count() >= 0.99 * judged.count()
    # made-up texts: without letters, in no learned language, and plain odd ones
    pick = random.Random(1)
    noise = " ".join("".join(pick.choices("бвгджзйклмнпрстфхцчшщ", k=6)) for _ in range(80))
    odd = with_clashes(docs_of(spark, [(1, None), (2, ""), (3, "12 !?"), (4, noise), (5, "x"), (None, "the")]), "score")
    got = {r["doc_id"]: r for r in identify(odd, models).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
    assert not any(got[i]["accepted"] for i in (1, 2, 3, 4)) and got[None]["accepted"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert identify(odd, None).where("lang_pred <> 'und'").count() == 0
    assert fit_models(docs.limit(0)) is None


def test_scores(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows += [(None, None), (3, ""), (-1, "unseenword " * 3)]
    learned = lambda i: i is not None and i % 5 != 1 and i >= 0
    docs = with_clashes(docs_of(spark, rows), "learned", "score")
    got = score_texts(docs, (F.col("doc_id") % 5 != 1) & (F.col("doc_id") >= 0)).collect()
    count = Counter(w for i, t in rows if learned(i) for w in [*words(t, fold=True), "\n"])
    total, types = sum(count.values()), len(count)
    want = Counter()
    for i, text in rows:
        w = [*words(text, fold=True), "\n"]
        base = sum(math.log10((count[x] + 0.5) / (total + 0.5 * (types + 1))) for x in w)
        want[i, not learned(i), len(w), sum(x in count for x in w), total, round(base, 5)] += 1
    assert Counter((*tuple(r)[:5], round(r["base_score"], 5)) for r in got) == want
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert score_texts(docs, F.lit(False)).count() == len(rows)


def test_words_are_scored_in_context(spark):
    pick = random.Random(4)
    chain = [f"w{i}" for i in range(50)]
    start = [pick.randrange(50) for _ in range(200)]
    rows = [(i, " ".join(chain[(k + j) % 50] for j in range(30))) for i, k in enumerate(start)]
    mixed = rows[0][1].split()
    pick.shuffle(mixed)
    # after "a" alone, "p" and "q" are equally likely
    pairs = [(1000 + i, t) for i, t in enumerate(["x a p", "y a q"] * 40)]
    asked = [(-1, rows[0][1]), (-2, " ".join(mixed)), (-3, "x a p"), (-4, "x a q"), (-5, "")]
    got = {r["doc_id"]: r for r in score_texts(docs_of(spark, rows + pairs + asked), F.col("doc_id") >= 0).collect()}
    assert math.isclose(got[-1]["base_score"], got[-2]["base_score"]) and got[-1]["score"] > got[-2]["score"] + 10
    assert got[-3]["score"] > got[-4]["score"] + 0.3
    assert got[-1]["n_known"] == got[-2]["n_known"] == 31


def test_scores_equal_a_model_of_plain_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("saleskiln.llm.language_model.BUCKET_BYTES", 2000)
    pick = random.Random(8)
    vocabulary = ["the", "of", *(f"{a}{b}" for a in "kmt" for b in ("a", "or", "ine", "é"))]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randrange(40))) for _ in range(300)]
    rows = [*enumerate(texts), (-1, "the of ka"), (-2, "the zzz of"), (-3, ""), (-4, "mor mor mor mor")]
    docs = docs_of(spark, rows)
    known = F.col("doc_id") >= 0
    trie = NgramTrie(train(docs.where(known), f"file://{tmp_path}")[0])

    def spelled(word):
        padded = b"  " + (b"\n" if word == "\n" else word.encode() + b" ")
        return 10 ** trie.log10(np.array([int.from_bytes(padded[k: k + 3], "big") for k in range(len(padded) - 2)])).sum()

    counts = [Counter(), Counter(), Counter()]
    for text in texts:
        w = ["\n", *text.split(), "\n"]
        for k in range(1, len(w)):
            for length in range(min(3, k + 1)):
                counts[length][tuple(w[k - length: k + 1])] += 1
    total = counts[0].total()
    unknown = SPELLING_SHARE * (1 - sum(spelled(w) for w, in counts[0]))
    for r in score_texts(docs, known).collect():
        w, want = ["\n", *dict(rows)[r["doc_id"]].split(), "\n"], 0.0
        for k in range(1, len(w)):
            n = counts[0][w[k],]
            chance = (1 - SPELLING_SHARE) * n / total + SPELLING_SHARE * spelled(w[k]) if n else unknown
            for length in range(1, min(3, k + 1)):
                run, prior = tuple(w[k - length: k + 1]), PRIORS[length - 1]
                chance = (counts[length][run] + prior * chance) / (counts[length - 1][run[:-1]] + prior)
            want += math.log10(chance)
        assert abs(r["score"] - want) < 0.03 * len(w), (w, r["score"], want)


def test_word_trie_finds_what_it_counted():
    made = np.random.default_rng(5)
    pairs = made.integers(0, 40, 300).astype(np.uint64)
    fans = made.integers(0, 4, 300)
    follows = made.integers(0, 9, fans.sum()).astype(np.uint64)
    owners = np.repeat(pairs, fans)
    trie = WordTrie.build(pairs, np.ones(300), fans, follows, np.ones(len(follows)), 2.0, 24)
    seen, runs = Counter(pairs.tolist()), Counter(zip(owners.tolist(), follows.tolist(), strict=True))
    for pair in range(45):
        node = trie.nodes_of(np.full(10, pair, np.uint64))
        assert abs(WordTrie.count(trie.counts_of(node))[0] - seen[pair]) <= 0.05 * seen[pair]
        want = [runs[pair, k] / (seen[pair] + 2) for k in range(10)]
        assert np.allclose(WordTrie.share(trie.shares_of(node, np.arange(10, dtype=np.uint64))), want, rtol=0.05)
    nothing = WordTrie.build(pairs[:0], pairs[:0], fans[:0], follows[:0], fans[:0], 2.0, 24)
    assert nothing.nodes_of(pairs[:2]).tolist() == [-1, -1] and not nothing.shares_of(np.array([-1]), follows[:1]).any()


def test_pointers_read_back():
    values = np.sort(np.random.default_rng(3).integers(0, 50_000, 5000))
    for row in (values, np.zeros(3, np.int64), np.arange(700), np.array([0, 10**9])):
        assert (EliasFano.encode(row)[np.arange(len(row))] == row).all()
