"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A feature is the presence of a hashed n-gram in a text.  Its value is the log
ratio of the n-gram's frequency in toxic and in other texts, so a logistic
regression starts from what naive Bayes knows and corrects it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.llm.language_id import balanced_sample
from sparktab.llm.ngrams import hashed_rows
from sparktab.llm.storage import materialise


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # a bucket's weight times its log-count ratio; one more entry, zero
    intercept: float
    size: int
    bits: int

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        sums = np.zeros(len(column))
        for first, end, rows, buckets in present(column, self.size, self.bits, self.weights != 0):
            sums[first:end] = np.bincount(rows, self.weights[buckets], end - first)
        return 1 / (1 + np.exp(-np.clip(sums + self.intercept, -500, 500)))


def present(column: pa.Array, size: int, bits: int, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For chunks of rows: first row, row after the last, and distinct (row in the chunk, bucket) pairs."""
    for first, end, buckets, starts in hashed_rows(column, size, bits):
        at = np.flatnonzero(wanted[buckets] if wanted is not None else buckets < 1 << bits)
        rows = np.searchsorted(starts, at, "right") - 1
        pairs = np.unique((rows << (bits + 1)) | buckets[at])
        yield first, end, pairs >> (bits + 1), pairs & ((2 << bits) - 1)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        size: int = 5, bits: int = 18, rows_per_label: int = 15000, least_ratio: float = 1.0, smoothing: float = 0.5) -> ToxicityModel:
    """Learn from documents labelled 1 (toxic) or 0; other labels and null texts are left out.

    ``rows_per_label`` bounds the documents of each label that are learned
    from (picked by a hash of the id), so their ids are few enough to be
    broadcast and the texts are not shuffled.  N-grams whose log-count ratio
    is below ``least_ratio`` either way tell too little and get weight zero.
    With only one of the labels present, every text scores near that label.
    """
    labels = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)"))
    chosen = balanced_sample(labels, F.col("id"), "label", rows_per_label)
    sample = materialise(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
                         .join(F.broadcast(chosen), "id").select("text", "label", "_share"), "toxicity-sample")
    totals = {r["label"]: (r["n"], r["share"]) for r in sample.groupBy("label").agg(F.count("*").alias("n"), F.first("_share").alias("share")).collect()}
    if len(totals) < 2:
        return ToxicityModel(np.zeros((1 << bits) + 1), 20.0 if 1 in totals else -20.0, size, bits)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << bits), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for first, end, own, buckets in present(batch.column(0), size, bits):
                for k in (0, 1):
                    found[k] += np.bincount(buckets[labels[first:end][own] == k], minlength=1 << bits)
        at = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[0, at]), pa.array(found[1, at])], names=["bucket", "other", "toxic"])

    found = (sample.select("text", "label").mapInArrow(counts, "bucket long, other long, toxic long")
             .groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow())
    per_label = np.full((2, 1 << bits), smoothing)
    for k, name in enumerate(("other", "toxic")):
        per_label[k, found.column("bucket").to_numpy()] += found.column(name).to_numpy()
    seen = per_label.sum(axis=0) >= 3 + 2 * smoothing
    ratio = np.log(per_label[1] / (totals[1][0] + 2 * smoothing)) - np.log(per_label[0] / (totals[0][0] + 2 * smoothing))
    ratio = np.append(np.where(seen & (np.abs(ratio) >= least_ratio), ratio, 0.0), 0.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, own, buckets in present(batch.column(0), size, bits, ratio != 0):
                offsets = np.searchsorted(own, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, end - first), pa.ListArray.from_arrays(offsets, pa.array(buckets.astype(np.int32)))],
                                                 names=["label", "buckets"])

    table = sample.select("text", "label").mapInArrow(features, "label int, buckets array<int>").toArrow().combine_chunks()
    lists = table.column("buckets").combine_chunks()
    labels = table.column("label").to_numpy().astype(np.float64)
    weights, intercept = _logistic(labels, np.where(labels == 1, 1 / totals[1][1], 1 / totals[0][1]),
                                   np.repeat(np.arange(len(labels)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(), ratio)
    return ToxicityModel(weights, intercept, size, bits)


def _logistic(labels: np.ndarray, row_weights: np.ndarray, rows: np.ndarray, buckets: np.ndarray, ratio: np.ndarray,
              penalty: float = 1e-4, steps: int = 150) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by accelerated gradient steps; returns weights times ratios."""
    row_weights = row_weights / row_weights.sum()
    values = ratio[buckets]
    lengths = np.bincount(rows, values * values, len(labels)) + 1
    rate = 4 / np.average(lengths, weights=row_weights)  # of the order of the inverse curvature
    w, b, best = np.zeros(len(ratio)), 0.0, np.inf
    last_w, last_b, speed = w, b, 1.0
    for _ in range(steps):
        ahead = (speed - 1) / (speed + 2)
        at_w, at_b = w + ahead * (w - last_w), b + ahead * (b - last_b)
        margins = np.bincount(rows, at_w[buckets] * values, len(labels)) + at_b
        loss = np.sum(row_weights * np.logaddexp(0, np.where(labels == 1, -margins, margins))) + penalty / 2 * at_w @ at_w
        if loss > best:  # too long a step: start again from here, more carefully
            rate, speed, best = rate / 2, 1.0, np.inf
            last_w, last_b = w, b
            continue
        gap = row_weights * (1 / (1 + np.exp(-np.clip(margins, -500, 500))) - labels)
        last_w, last_b, best, speed = w, b, loss, speed + 1
        w = at_w - rate * (np.bincount(buckets, gap[rows] * values, len(ratio)) + penalty * at_w)
        b = at_b - rate * gap.sum()
    return w * ratio, b


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of being toxic (a column of that name is replaced); a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != score_col]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField(score_col, T.DoubleType())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shared.value.score(batch.column(len(kept))))], names=[*kept, score_col])

    return docs.select(*[F.col(c) for c in kept], F.col(text_col).alias("_scored_text")).mapInArrow(rows, schema)
