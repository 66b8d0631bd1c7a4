"""Jobs that apply the training-data operators to a folder of tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.llm import (
    decontamination,
    language_id,
    licenses,
    manifest,
    mixing,
    nearest,
    packing,
    ranked_search,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from sparktab.llm.storage import read_documents
from sparktab.session import scratch_path


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of training."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labelled documents is held out of training."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, read_documents(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it stands there."""
    found = decontamination.find_leaks(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every vector whose id is divisible by 50."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_documents(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return nearest.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, id_col="vec_id").select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list the records."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_documents(spark, folder, "pages"), path, datetime.now(timezone.utc))
    return warc.read_archives(spark, path, with_payload=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules on its address and by the decisions on its aliases."""
    return url_filter.judge(read_documents(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096."""
    return packing.pack(read_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or whose notices it holds."""
    found = licenses.scan(read_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min("names.first_word").alias("first_word"),
                        F.array_max("names.first_word").alias("last_word"), _joined(F.col("names.label")).alias("base_labels"),
                        _joined(F.concat("names.label", "spans.label")).alias("labels"),
                        F.coalesce(F.array_max("spans.share"), F.when(F.size("names") > 0, F.lit(0.5)), F.lit(0.0)).alias("score"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match every benchmark item's words best."""
    found = ranked_search.rank_documents(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents by source, checked against a copy in which a fifth of the texts lost its capitals."""
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    leaves = read_documents(spark, folder).select(
        F.col("doc_id").alias("id"), F.col("source").alias("group"), manifest.leaf_hash([*MANIFEST_COLUMNS, "text"]).alias("leaf"),
        manifest.leaf_hash([*MANIFEST_COLUMNS, changed]).alias("found"))
    return manifest.verify(manifest.build(leaves)).withColumnsRenamed({"id": "doc_id", "group_root": "subroot"})


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixed = mixing.mix(read_documents(spark, folder), weights=(5, 2, 1), share=1.5)
    taken = F.aggregate("draws.words", F.lit(0).cast("long"), lambda total, words: total + words)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))
