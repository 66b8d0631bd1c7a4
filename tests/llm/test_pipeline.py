"""The corpus pipeline: what goes, what stays, odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparktab.llm import simhash

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: copies, a repeated row, an id with two texts, nulls.
    text, other = (" ".join(f"{w}{i}" for i in range(200)) for w in ("one", "two"))
    rows = [(5, text), (3, text), (3, text), (9, text + " more"), (9, other), (None, other), (None, None), (8, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row_key string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0), r["text"]) for r in kept.collect()) == [(3, text), (8, ""), (9, other)]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_stages_keep_the_columns_and_every_kept_document_is_packed(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("score", F.lit("clash"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialise(stage(spark, docs, odd_dir), name)
        assert after.columns == docs.columns and after.subtract(docs).isEmpty()
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > counts[4] > counts[0] / 4
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.where("start = 0").count() == counts[-1]


def test_no_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_after = stage(spark, docs, odd_dir)
        assert docs_after.count() == 0
