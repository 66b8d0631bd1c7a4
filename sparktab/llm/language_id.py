"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row per n-gram bucket and one
column per language: a few megabytes whatever the size of the corpus, so it
is broadcast, and whole batches of texts are scored by looking buckets up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.llm.ngrams import hashed_rows, row_sums

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # (buckets + 1, languages); the last row is zero
    log_prior: np.ndarray
    size: int
    bits: int

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's likeliest language and its posterior probability."""
        best, share = np.zeros(len(column), np.int64), np.zeros(len(column))
        tables = [np.ascontiguousarray(self.log_probability[:, k]) for k in range(len(self.languages))]
        for first, end, buckets, starts in hashed_rows(column, self.size, self.bits):
            logs = np.stack([row_sums(t[buckets], starts) for t in tables], axis=1) + self.log_prior
            best[first:end] = logs.argmax(axis=1)
            share[first:end] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return best, share


def balanced_sample(rows: DataFrame, key: Column, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if it has fewer), chosen by a hash of ``key``.

    Adds ``_share``, the share of the label's rows that was kept.  A label
    set is small by nature, so its counts may reach the driver.
    """
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0.0)
    for r in counts:
        share = F.when(F.col(label) == F.lit(r[0]), F.lit(min(1.0, per_label / r[1]))).otherwise(share)
    return rows.withColumn("_share", share).where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < F.col("_share") * 1_000_000)


def fit(rows: DataFrame, text_col: str = "text", label_col: str = "lang", size: int = 3, bits: int = 16,
        rows_per_language: int = 5000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from labelled texts; rows without text or label are left out.

    ``rows_per_language`` bounds the texts of each language that are learned
    from (picked by a hash of the text); every language present is learned.
    """
    rows = rows.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).dropna()
    sample = balanced_sample(rows, F.col("text"), "label", rows_per_language)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names, codes = np.unique(batch.column(1).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for first, end, buckets, starts in hashed_rows(batch.column(0), size, bits):
                for k in np.unique(codes[first:end]):
                    own = np.repeat(codes[first:end] == k, np.diff(starts))
                    found = np.bincount(buckets[own], minlength=(1 << bits) + 1)[:-1]
                    totals[names[k]] = totals.get(names[k], 0) + found
        for name, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(found[at])],
                                             names=["label", "bucket", "n"])

    found = (sample.select("text", "label").mapInArrow(counts, "label string, bucket long, n long")
             .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow())
    labels = found.column("label").to_numpy()
    languages = sorted(set(labels))
    table = np.full(((1 << bits) + 1, len(languages)), smoothing)
    for k, language in enumerate(languages):
        own = labels == language
        table[found.column("bucket").to_numpy()[own], k] += found.column("n").to_numpy()[own]
    logs = np.log(table / table[:-1].sum(axis=0)) if languages else table
    logs[-1] = 0
    return LanguageModel(languages, logs, np.full(len(languages), -np.log(max(1, len(languages)))), size, bits)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text",
            language_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its probability (columns of these names are replaced).

    A null text, a text without a letter, or a model that has learned no
    language gives ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (language_col, score_col)]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(language_col, T.StringType()), T.StructField(score_col, T.DoubleType())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNDETERMINED], object)
        for batch in batches:
            letters = batch.column(len(kept)).to_numpy(zero_copy_only=False)
            best, score = own.score(batch.column(len(kept) + 1)) if own.languages else (np.zeros(len(letters), np.int64), np.zeros(len(letters)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()), pa.array(np.where(letters, score, 0.0))],
                names=[*kept, language_col, score_col])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.select(*[F.col(c) for c in kept], letters.alias("_letters"), F.col(text_col).alias("_scored_text")).mapInArrow(rows, schema)
