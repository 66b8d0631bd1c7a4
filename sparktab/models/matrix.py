"""Training rows packed into blocks that every learner passes over.

A block holds some thousand rows as NumPy arrays.  A training step is one Spark
job in which tasks sum up what a learner asks for over their blocks.  Many fits
(the folds of a cross-validation, the trials of a search) take their steps
together, so they share the jobs and the passes over the data.  Blocks are kept
as an RDD of NumPy arrays: a training step is work on whole blocks that no column
expression can state, and takes a fraction of the time that planning a query would.

Results don't depend on how the input was laid out: rows are dealt to blocks by
a hash of their id, bins come from counts of rounded values, and whatever is
summed is first rounded to a grid on which double sums are exact, in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparktab.session import scratch_path
from sparktab.sources.tables import store_and_read

BLOCK_ROWS = 16_384
ROWS_A_PARTITION = 50_000
MOST_BINS = 255  # a missing value's own bin included
COLLECTED_BYTES = 64_000_000  # sums of all tasks beyond this are added up by a shuffle first
NO_FOLD = -1

Sums = dict[int, np.ndarray]
LeftOut = int | tuple[int, ...] | None  # the fold, or folds, that a fit doesn't see


@dataclass(frozen=True)
class Block:
    x: np.ndarray | None  # rows by features; NaN where missing
    bins: np.ndarray  # the same as bin numbers
    label: np.ndarray
    fold: np.ndarray
    id: np.ndarray
    state: dict[int, np.ndarray] | None = None  # what each fit keeps for its rows

    def __len__(self) -> int:
        return len(self.label)


Work = Callable[[Block], Iterator[tuple[int, np.ndarray]]]


def outside(fold: np.ndarray, left_out: LeftOut) -> np.ndarray:
    """Which of these folds are not left out."""
    return np.ones(len(fold), bool) if left_out is None else ~np.isin(fold, left_out)


def snapped(values: np.ndarray, rows: int) -> np.ndarray:
    """Values of size about one, rounded so that a sum over ``rows`` of them is exact in any order."""
    grid = 2.0 ** (48 - int(max(rows, 1)).bit_length())
    return np.rint(values * grid) / grid


def partial_sums(blocks: RDD[Block], work: Work) -> RDD[tuple[int, np.ndarray]]:
    """The (key, vector) pairs that ``work`` gives for each block, summed by key within each partition."""

    def partial(own: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        found: Sums = {}
        for block in own:
            for key, vector in work(block):
                found[key] = found[key] + vector if key in found else vector
        return iter(found.items())

    return blocks.mapPartitions(partial)


def sum_blocks(blocks: RDD[Block], work: Work, size: int) -> Sums:
    """Sum the (key, vector) pairs that ``work`` gives for each block; ``size`` is about how many numbers these hold."""
    parts = partial_sums(blocks, work)
    if blocks.getNumPartitions() * size * 8 > COLLECTED_BYTES:
        parts = parts.reduceByKey(np.add)
    total: Sums = {}
    for key, vector in parts.collect():
        total[key] = total[key] + vector if key in total else vector
    return total


@dataclass(frozen=True)
class Matrix:
    """Blocks of labelled rows, and how their features are cut into bins.

    A value is in the bin numbered by how many of its feature's ``edges`` it
    reaches; missing values are in the one after the last.  ``counts`` has the
    rows of each fold (the last row: of none) and class.
    """

    spark: SparkSession
    blocks: RDD[Block]
    features: list[str]
    classes: int
    edges: list[np.ndarray]
    counts: np.ndarray

    def rows(self, left_out: LeftOut = None) -> np.ndarray:
        """Rows of each class outside the folds that are left out."""
        return self.counts[outside(np.append(np.arange(len(self.counts) - 1), NO_FOLD), left_out)].sum(axis=0)

    def sums(self, work: Work, size: int) -> Sums:
        return sum_blocks(self.blocks, work, size)

    def release(self) -> None:
        self.blocks.unpersist()


def bins_of(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin numbers of rows of features."""
    return np.stack([np.searchsorted(np.append(e, np.inf), x[:, i], "right") for i, e in enumerate(edges)], axis=1).astype(np.uint8)


def chosen_edges(values: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Where to cut a feature with these values (ascending): between all of them, or into parts of about equal counts."""
    if len(values) <= most:
        return values[1:]
    share = np.cumsum(counts)[:-1] * most // counts.sum()  # the part in which each value but the last ends
    return values[1:][np.diff(share, prepend=0) > 0][:most - 1]


def pack(data: DataFrame, features: list[str], classes: int, folds: int = 0, most_bins: int = MOST_BINS) -> Matrix:
    """Pack rows of (row_id, label, fold, *features); labels and folds count from 0."""
    spark = data.sparkSession

    width = len(features)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BLOCK_ROWS):
                ids, label, fold, *x = (c.to_numpy(zero_copy_only=False) for c in whole.slice(first, BLOCK_ROWS).columns)
                arrays = np.stack(x, axis=1).astype(np.float64), label.astype(np.int32), fold.astype(np.int32), ids.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=["x", "label", "fold", "id"])

    rows = data.select("row_id", "label", "fold", *features)
    parts = max(8, rows.count() // ROWS_A_PARTITION)
    dealt = rows.repartition(parts, F.xxhash64("row_id")).sortWithinPartitions("row_id").mapInArrow(packed, "x binary, label binary, fold binary, id binary")
    stored = store_and_read(dealt, scratch_path(spark, "training-rows"))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each feature has which value, rounded down to 12 significant bits, and each fold (as -2, -3, ...) which label."""
        for batch in batches:
            for row in batch.to_pylist():
                x = np.frombuffer(row["x"]).reshape(-1, width)
                kept = (x.view(np.uint64) & np.uint64(0xFFFF_FF00_0000_0000)).view(np.float64)
                columns = [(i, kept[~np.isnan(x[:, i]), i]) for i in range(width)]
                fold, label = np.frombuffer(row["fold"], np.int32), np.frombuffer(row["label"], np.int32).astype(np.float64)
                for key, own in columns + [(-2 - f, label[fold == f]) for f in np.unique(fold).tolist()]:
                    found, n = np.unique(own, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), key)), pa.array(found), pa.array(n)], names=["feature", "value", "n"])

    found = stored.select("x", "label", "fold").mapInArrow(values, "feature long, value double, n long").groupBy("feature", "value").agg(F.sum("n").alias("n")).toPandas()
    found = found.sort_values(["feature", "value"])
    edges = [chosen_edges(own["value"].to_numpy(), own["n"].to_numpy(), most_bins - 1) for own in (found[found["feature"] == i] for i in range(width))]
    counts = np.zeros((folds + 1, classes), np.int64)
    for feature, label, n in found[found["feature"] < 0].itertuples(index=False):
        counts[-2 - int(feature), int(label)] = n  # fold -1 is the last row

    def block(row: Row) -> Block:
        x = np.frombuffer(row.x).reshape(-1, width)
        return Block(x, bins_of(x, edges), *(np.frombuffer(row[c], t) for c, t in (("label", np.int32), ("fold", np.int32), ("id", np.int64))))

    return Matrix(spark, stored.rdd.map(block).persist(StorageLevel.MEMORY_AND_DISK), features, classes, edges, counts)
