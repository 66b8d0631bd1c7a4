"""Forests that are too large for one machine: the top of each tree is at hand, its subtrees are in a table.

To score rows, each is sent to the subtree that it reaches in every tree.  There
it votes, and its votes are added up.  Rows travel in blocks, and tasks hold one
subtree and one block at a time, whatever the size of the forest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.models.matrix import BLOCK_ROWS, Block, LeftOut, Matrix, bins_of, outside
from sparktab.models.trees import LOCAL_ROWS, Sapling, Trees, grown_parts, joined
from sparktab.session import scratch_path
from sparktab.sources.tables import store_and_read

SUBTREE = "subtree"  # the name of subtrees' rows among those of a stored model
STORED_SCHEMA = "name string, start long, type string, shape array<long>, data binary"
_NODE = np.dtype([("feature", "<u2"), ("cut", "u1"), ("child", "<i4")])
_VOTE = np.dtype([("row", "<i4"), ("class", "<u2"), ("share", "<f8")])
_GRID = 2.0**32  # shares are multiples of its inverse, so that their sums are exact in any order
_MOST_TASKS = 2000


@dataclass(frozen=True)
class Top:
    """The tops of a forest's trees; ``goes_on`` has the number of the subtree at each node, or -1."""

    trees: Trees
    goes_on: np.ndarray
    importance: dict[str, np.ndarray]


def grow_stored(matrix: Matrix, forests: Sequence[list[Sapling]], local_rows: int = LOCAL_ROWS) -> tuple[list[Top], str]:
    """Grow forests and store their subtrees; gives each one's top, and the path of the table with all subtrees."""
    tops, local, parts = grown_parts(matrix, [s for forest in forests for s in forest], local_rows)
    features = len(matrix.features)

    def row(found: tuple[int, Trees]) -> tuple[str, int, str, list[int], bytearray, list[float], list[float]]:
        i, tree = found
        nodes = np.empty(len(tree.child), _NODE)
        nodes["feature"], nodes["cut"], nodes["child"] = tree.feature, tree.cut, tree.child
        kinds = tree.importance(features)
        return SUBTREE, i, "", [], bytearray(np.int64(len(nodes)).tobytes() + nodes.tobytes() + tree.values.tobytes()), *(kinds[kind].astype(float).tolist() for kind in ("split", "gain"))

    path = scratch_path(matrix.spark, "subtrees")
    stored = store_and_read(matrix.spark.createDataFrame(parts.map(row), f"{STORED_SCHEMA}, split array<double>, gain array<double>"), path)
    ends = np.cumsum([len(forest) for forest in forests])
    owner = np.searchsorted(ends, [t for t, _, _, _ in local], "right")  # the forest of each subtree
    totals = {kind: np.zeros((len(forests), features)) for kind in ("split", "gain")}
    for own in stored.select("start", "split", "gain").toLocalIterator():
        for kind, total in totals.items():
            total[owner[own.start]] += own[kind]

    found = []
    for n, end in enumerate(ends):
        first, at = end - len(forests[n]), np.cumsum([0, *(len(t.child) for t in tops)])
        trees = joined(tops[first:end])
        goes_on = np.full(len(trees.child), -1)
        for i in np.flatnonzero(owner == n).tolist():
            goes_on[at[local[i][0]] - at[first] + local[i][1]] = i
        found.append(Top(trees, goes_on, {kind: total[n] + trees.importance(features)[kind] for kind, total in totals.items()}))
    return found, path


def subtrees(spark: SparkSession, path: str, goes_on: np.ndarray) -> DataFrame:
    """The stored subtrees of one forest; their numbers follow each other."""
    own = goes_on[goes_on >= 0].tolist() or [-1]
    return spark.read.schema(STORED_SCHEMA).parquet(path).where((F.col("name") == SUBTREE) & F.col("start").between(min(own), max(own)))


def pack_rows(data: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Blocks (block, bins, first, second) of rows of two columns to keep, and features."""
    kept = data.schema.fields[:2]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                own = whole.slice(at, BLOCK_ROWS)
                x = np.stack([c.to_numpy(zero_copy_only=False) for c in own.columns[2:]], axis=1)
                lists = [pa.ListArray.from_arrays(pa.array([0, own.num_rows], pa.int32()), c) for c in own.columns[:2]]
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([bins_of(x, edges).tobytes()], pa.binary()), *lists], names=["block", "bins", "first", "second"])
                block += 1

    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("bins", T.BinaryType()),
                           *(T.StructField(n, T.ArrayType(f.dataType)) for n, f in zip(("first", "second"), kept))])
    return store_and_read(data.mapInArrow(packed, schema), scratch_path(data.sparkSession, "rows-to-score"))


def held_out_rows(matrix: Matrix, left_out: LeftOut) -> DataFrame:
    """Blocks of the training rows in the folds that a fit left out; both columns kept are the label."""

    def rows(part: int, blocks: Iterator[Block]) -> Iterator[tuple[int, bytearray, list[int], list[int]]]:
        for n, block in enumerate(blocks):
            if (mine := ~outside(block.fold, left_out)).any():
                label = block.label[mine].tolist()
                yield part << 32 | n, bytearray(block.bins[mine].tobytes()), label, label

    found = matrix.spark.createDataFrame(matrix.blocks.mapPartitionsWithIndex(rows), "block long, bins binary, first array<int>, second array<int>")
    return store_and_read(found, scratch_path(matrix.spark, "held-out-rows"))


def score(spark: SparkSession, packed: DataFrame, trees: Trees, goes_on: np.ndarray, path: str, features: int) -> DataFrame:
    """(first, second, scores): the two columns kept of each row, and the sum of its trees' votes by class."""
    classes, trees_count = trees.values.shape[1], len(trees.roots)
    shared = spark.sparkContext.broadcast((vars(trees), goes_on))  # arrays only: executors may lack this package, which unpickling its classes needs

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops, subtree_at = Trees(**shared.value[0]), shared.value[1]
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                bins = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, features)
                for root in tops.roots:
                    to = subtree_at[tops.leaves(bins, root)]
                    order = np.argsort(to, kind="stable")
                    order = order[np.searchsorted(to[order], 0):]
                    if not len(order):
                        continue
                    found, firsts = np.unique(to[order], return_index=True)
                    parts = np.split(order.astype(np.int32), firsts[1:])
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), block)), pa.array([p.tobytes() for p in parts], pa.binary()),
                                                      pa.array([bins[p].tobytes() for p in parts], pa.binary())], names=["subtree", "block", "rows", "data"])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, shares = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                block, data = batch.column(1)[i].as_py(), batch.column(3)[i].as_buffer()
                if block < 0:  # a subtree comes before the rows that reach it
                    count = int(np.frombuffer(data, np.int64, 1)[0])
                    nodes, values = np.frombuffer(data, _NODE, count, 8), np.frombuffer(data, np.float64, offset=8 + count * _NODE.itemsize).reshape(-1, classes)
                    tree = Trees(nodes["feature"].astype(np.int32), nodes["cut"].astype(np.int32), nodes["child"].astype(np.int32), np.zeros(0), np.zeros(1, np.int32), values)
                    shares = np.rint(values * _GRID) / _GRID
                    continue
                bins = np.frombuffer(data, np.uint8).reshape(-1, features)
                own = shares[-1 - tree.child[tree.leaves(bins, 0)]]
                at, label = np.nonzero(own)
                votes = np.empty(len(at), _VOTE)
                votes["row"], votes["class"], votes["share"] = np.frombuffer(batch.column(2)[i].as_buffer(), np.int32)[at], label, own[at, label]
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([votes.tobytes()], pa.binary())], names=["block", "data"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = Trees(**shared.value[0])
        kept, total = None, None

        def finished() -> pa.RecordBatch:
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(total) + 1) * classes, pa.int32()), pa.array(total.ravel()))
            return pa.RecordBatch.from_arrays([*kept, lists], names=["first", "second", "scores"])

        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column(2)[i].as_buffer()
                if not batch.column(1)[i].as_py():  # a block comes before its votes
                    if kept is not None:
                        yield finished()
                    kept = [batch.column(c).slice(i, 1).flatten() for c in (3, 4)]
                    total = np.rint(tops.total(np.frombuffer(data, np.uint8).reshape(-1, features)) * _GRID) / _GRID
                else:
                    votes = np.frombuffer(data, _VOTE)
                    total += np.bincount(votes["row"] * np.int64(classes) + votes["class"], votes["share"], total.size).reshape(total.shape)
        if kept is not None:
            yield finished()

    routed = packed.select("block", "bins").mapInArrow(route, "subtree long, block long, rows binary, data binary")
    first = subtrees(spark, path, goes_on).select(F.col("start").alias("subtree"), F.lit(-1).cast("long").alias("block"), F.lit(None).cast("binary").alias("rows"), "data")
    votes = (first.unionByName(routed).repartition(max(1, min(int((goes_on >= 0).sum()), _MOST_TASKS)), "subtree").sortWithinPartitions("subtree", "block")
             .mapInArrow(vote, "block long, data binary").withColumn("is_vote", F.lit(True)))
    blocks = packed.select("block", F.lit(False).alias("is_vote"), F.col("bins").alias("data"), "first", "second")
    everything = blocks.unionByName(votes, allowMissingColumns=True).repartition(max(1, min(packed.count(), _MOST_TASKS)), "block").sortWithinPartitions("block", "is_vote")
    schema = T.StructType([*(T.StructField(n, packed.schema[n].dataType.elementType) for n in ("first", "second")), T.StructField("scores", T.ArrayType(T.DoubleType()))])
    return everything.mapInArrow(add_up, schema).withColumn("scores", F.transform("scores", lambda s: s / trees_count))
