"""A corpus made ready for training: clean, in known languages, without copies or benchmark items, packed.

Each stage works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.llm import decontamination, language_id, packing, simhash, toxicity
from sparktab.llm.storage import fresh_name, materialise, read_documents

MOST_TOXIC = 0.3  # a document with this score or a higher one goes
LEAST_CERTAIN = 0.5  # a document whose language is less certain goes


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels finds clean."""
    score = fresh_name(docs, "toxicity")
    model = toxicity.fit(docs, read_documents(spark, folder, "labels"))
    return toxicity.score(docs, model, score_col=score).where(F.col(score) < MOST_TOXIC).drop(score)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; texts without a letter go."""
    language, score = fresh_name(docs, "language"), fresh_name(docs, "certainty")
    found = language_id.predict(docs, language_id.fit(docs), language_col=language, score_col=score)
    return found.where((F.col(language) != language_id.UNDETERMINED) & (F.col(score) >= LEAST_CERTAIN)).drop(language, score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaks(docs, read_documents(spark, folder, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 4096 tokens, one row a piece."""
    return packing.pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
