"""Prepare a training corpus: five stages, each reading what the one before it kept.

``run(spark, data_dir)`` applies them to the documents below ``data_dir``.  Every stage's
result is written as Parquet to the shared folder and read again, so a lost executor never
costs more than the stage it was running.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskiln.llm import decontamination, language_id, near_duplicates, packing, pii
from saleskiln.llm.components import broadcast_if_small
from saleskiln.session import new_run_dir
from saleskiln.sources.tables import staged


DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Carry further columns of the documents through a stage, whatever their names."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = (c if c in DOCUMENT_COLUMNS else f"further_{i}" for i, c in enumerate(docs.columns))
        return stage(spark, docs.toDF(*names), data_dir).toDF(*docs.columns)
    return run


@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages learned from the labelled ones.

    NULL texts and texts without letters go; repeated rows are judged alike.
    """
    models = language_id.fit_models(language_id.training_rows(docs))
    judged = language_id.identify(docs, models)
    return judged.where("accepted").select(docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest id.

    Where rows repeat an id, equal rows count once; different texts under one id all stay
    unless a similar document has a smaller id.
    """
    folder = new_run_dir(spark, "duplicate_ids")
    groups = staged(near_duplicates.link_similar(docs), f"{folder}/groups")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    marked = (groups.groupBy(F.col("doc_id").alias("id"))
              .agg(F.max(first).alias("stays"), F.count("*").alias("rows")).where("rows > 1 or not stays"))
    marked = broadcast_if_small(staged(marked, f"{folder}/marked"))
    judged = docs.join(marked, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    single = judged.where(F.col("rows").isNull()).select(docs.columns)
    repeated = judged.where("rows > 1 and stays").select(docs.columns).distinct()
    return single.unionByName(repeated)


@keeps_columns
def drop_leaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    NULL texts stay.  Where rows repeat an id, one leaked text drops all rows of that id.
    """
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = broadcast_if_small(staged(leaks.select(F.col("doc_id").alias("leaked_id")).distinct(),
                                      new_run_dir(spark, "leaked_ids")))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left_anti")


@keeps_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences, token ids included."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_documents),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
