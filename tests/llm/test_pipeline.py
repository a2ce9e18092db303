"""The corpus pipeline: each stage's decisions take effect and clean documents stay."""

import random

import corpus_pipeline
from saleskiln.session import new_run_dir
from tests.llm.helpers import docs_of, with_clashes

CLASHES = ["key", "cuts", "score", "id", "rows", "leaked_id", "document", "further_0"]


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 150")
    pick = random.Random(8)
    plain = [" ".join(pick.choices(docs.first()["text"].split(), k=120)) for _ in range(4)]
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    # made-up documents: a copy, a leaked item, an address, none of a language
    added = docs_of(spark, [(9001, plain[0]), (9002, plain[0]), (9003, f"{plain[1]} {item}"), (9004, f"{plain[2]} a@b.example"),
                            (9005, "12345 !!"), (9006, None), (9007, plain[3]), (9007, plain[3])])
    kept = docs = with_clashes(docs.unionByName(added), *CLASHES)
    folder = new_run_dir(spark, "pipeline_test")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, kept, sf001)
        assert result.columns == docs.columns
        result.write.parquet(f"{folder}/{name}")
        kept = spark.read.parquet(f"{folder}/{name}")
    rows = [(r["doc_id"], r["text"]) for r in kept.where("doc_id > 9000").collect()]
    assert sorted(rows) == [(9001, plain[0]), (9004, f"{plain[2]} [EMAIL]"), (9007, plain[3])]
    assert kept.count() > 120
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    assert packed.where("octet_length(ids) <> 4 * length").count() == 0
    assert kept.select(*CLASHES).distinct().collect() == [("x",) * len(CLASHES)]
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()


def test_empty_tables_pass_every_stage(spark, sf001):
    docs = docs_of(spark, [(1, "none")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.count() == 0
