"""Packing into fixed windows, each filled with documents that resemble its first one.

All documents are put in an order in which similar ones are close, wherever they
were stored, and neighbours in it are dealt into shards.  Each shard holds a BM25
inverted index, whose word weights come from all documents.  A window starts with
a seed document; the index ranks the shard's unused documents by their similarity
to it, and they fill the window in that order.  The last one is cut where the window ends and its rest seeds the next
window, so windows are full.  What is left at a shard's end goes to sequences
whose lengths are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.llm.arrays import chunks, text_bytes
from sparktab.llm.storage import materialise
from sparktab.llm.tokens import id_bytes, read_tokenizer, word_tokens

K1, B = 1.2, 0.75
_DIMENSIONS = 64  # of the vectors that order documents
_MOST_CUTS = 12  # levels of the tree that orders them; its leaves are ordered within
_SAMPLED = 32  # documents a leaf from which the tree is learnt


def distinct_terms(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count of every term of each document, in this order."""
    pairs, tf = np.unique((np.repeat(np.arange(len(starts) - 1), np.diff(starts)) << 32) | ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, tf


@dataclass(frozen=True)
class Statistics:
    """What BM25 needs to know of all documents."""

    documents: int
    tokens: int
    holders: np.ndarray  # for each term, how many documents have it

    @staticmethod
    def of(ids: np.ndarray, starts: np.ndarray) -> Statistics:
        return Statistics(len(starts) - 1, len(ids), np.bincount(distinct_terms(ids, starts)[1]))

    def weights(self, terms: np.ndarray, tf: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """BM25 weights of terms that stand ``tf`` times in documents of the given lengths."""
        idf = np.log1p((self.documents - self.holders + 0.5) / (self.holders + 0.5))
        return idf[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths * self.documents / max(1, self.tokens)))


class LexicalIndex:
    """BM25 inverted index of a shard's documents, with token ids as terms."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, statistics: Statistics) -> None:
        count = len(starts) - 1
        docs, terms, tf = distinct_terms(ids, starts)
        self.of_doc = np.searchsorted(docs, np.arange(count + 1))
        order = np.argsort(terms, kind="stable")
        _, self.terms, held = np.unique(terms, return_inverse=True, return_counts=True)
        self.posted = np.concatenate(([0], np.cumsum(held)))
        weight = statistics.weights(terms, tf, np.diff(starts)[docs])
        self.docs, self.weights, self.count = docs[order], weight[order], count

    def scores(self, doc: int) -> np.ndarray:
        """Similarity of every document of the shard to one of them."""
        terms = self.terms[self.of_doc[doc]:self.of_doc[doc + 1]]
        lengths = self.posted[terms + 1] - self.posted[terms]
        ends = np.cumsum(lengths)
        at = np.repeat(self.posted[terms] - ends + lengths, lengths) + np.arange(ends[-1])
        return np.bincount(self.docs[at], self.weights[at], self.count)


@dataclass(frozen=True)
class SimilarOrder:
    """A binary tree of cuts through vectors, whose leaves from left to right put similar ones close."""

    normals: np.ndarray  # of each node: the direction in which its vectors differ most; the root is node 1
    cuts: np.ndarray

    @staticmethod
    def learn(vectors: np.ndarray, depth: int) -> SimilarOrder:
        normals, cuts, groups = np.zeros((2 << depth, _DIMENSIONS), np.float32), np.zeros(2 << depth, np.float32), {1: vectors}
        for node in range(1, 2 << depth):
            own = groups.pop(node)
            if len(own) > 1:
                normals[node] = np.linalg.eigh(np.cov(own.T))[1][:, -1]
                along = np.sort(own @ normals[node])
                first = (len(own) - 1) // 3
                middle = along[first:len(own) - first]  # the widest gap there parts the fewest similar vectors
                gap = int(np.argmax(np.diff(middle)))
                cuts[node] = (middle[gap] + middle[gap + 1]) / 2
            if node < 1 << depth:
                right = own @ normals[node] > cuts[node]
                groups[2 * node], groups[2 * node + 1] = own[~right], own[right]
        return SimilarOrder(normals, cuts)

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf of each vector, and its place along the leaf's own direction."""
        node = np.ones(len(vectors), np.int64)
        while True:
            along = np.einsum("ij,ij->i", vectors, self.normals[node])
            if not len(node) or 2 * node[0] >= len(self.cuts):
                return node, along
            node = 2 * node + (along > self.cuts[node])


def document_vectors(ids: np.ndarray, starts: np.ndarray, statistics: Statistics, directions: np.ndarray) -> np.ndarray:
    """Unit vectors with a high inner product where documents share weighty terms; no document is without an id."""
    docs, terms, tf = distinct_terms(ids, starts)
    weights = np.where(statistics.holders[terms] > 1, statistics.weights(terms, tf, np.diff(starts)[docs]), 0).astype(np.float32)
    sums = np.add.reduceat(directions[terms] * weights[:, None], np.searchsorted(docs, np.arange(len(starts) - 1)))
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def pack_shard(ids: np.ndarray, starts: np.ndarray, window: int, statistics: Statistics | None = None) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, its start, length, sequence, offset) that hold every id of a shard once.

    All sequences are full but those at the shard's end, which have lengths
    that are powers of two.  ``statistics`` default to the shard's own.
    """
    index, lengths = LexicalIndex(ids, starts, statistics or Statistics.of(ids, starts)), np.diff(starts)
    used, pieces = np.zeros(len(lengths), bool), []
    waiting, sequence, filled, next_seed = int(lengths.sum()), 0, 0, 0
    size = window
    seed, cut = -1, 0
    ranked: Iterator[int] = iter(())
    while waiting:
        if filled == 0:  # a new sequence
            if waiting < window:
                size = 1 << (waiting.bit_length() - 1)
            if seed < 0:
                while used[next_seed]:
                    next_seed += 1
                seed, used[next_seed] = next_seed, True
            doc, ranked = seed, None
        elif seed < 0:
            if ranked is None:
                similar = index.scores(doc)
                free = np.flatnonzero(~used)
                ranked = iter(free[np.argsort(-similar[free], kind="stable")].tolist())
            seed = next(ranked)
            used[seed] = True
        take = min(size - filled, int(lengths[seed]) - cut)
        pieces.append((seed, cut, take, sequence, filled))
        filled, cut, waiting = filled + take, cut + take, waiting - take
        if cut == lengths[seed]:
            seed, cut = -1, 0
        if filled == size:
            sequence, filled = sequence + 1, 0
    return pieces


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 4096, end_id: int = 2,
         tokenizer_path: str | None = None, shard_docs: int = 1024, shard_tokens: int = 2_000_000) -> DataFrame:
    """One row per piece: id, start, length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.

    A document is its text's token ids and ``end_id``; a null text is empty.
    Every row of ``docs`` is packed, repeated rows and null ids included, and
    each of its ids is in exactly one piece.  ``tokenizer_path`` defaults to
    the word-level file in the folder that ``TOKENIZER_DIR`` names.  A shard is
    closed at ``shard_docs`` documents or ``shard_tokens`` ids, which bounds
    memory.  Similar documents mostly share a shard, wherever they were stored,
    but not always: a window is filled from its seed's shard only.
    """
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    width = f"<u{id_bytes(definition.value, end_id)}"  # of stored ids: they are most of what is written and shuffled
    id_field = T.StructField("id", docs.schema[id_col].dataType)
    schema = T.StructType([id_field, T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = word_tokens(definition.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, to in chunks(text_bytes(batch.column(1))[1], 4 << 20):
                own = batch.slice(at, to - at)
                ids, starts = encoder.encode(own.column(1).to_pylist(), end_id)
                ids = ids.astype(width)
                for first, end in chunks(ids.itemsize * starts):
                    yield pa.RecordBatch.from_arrays(
                        [own.column(0).slice(first, end - first), pa.array(np.arange(row + first, row + end)),
                         pa.array([ids[a:b].tobytes() for a, b in zip(starts[first:end], starts[first + 1:end + 1])], pa.binary())], names=["id", "row", "ids"])
                row += own.num_rows

    encoded = materialise(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        encode, T.StructType([id_field, T.StructField("row", T.LongType()), T.StructField("ids", T.BinaryType())])), "token-ids")
    statistics = count_terms(encoded, width)
    shared = context.broadcast(statistics)
    ordered = in_similar_order(encoded, width, statistics, max(statistics.documents / shard_docs, statistics.tokens / shard_tokens))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for keys, ids, starts in shards(batches, shard_docs, shard_tokens, width):
            pieces = np.array(pack_shard(ids, starts, window, shared.value), np.int64)
            doc, start, length, own, offset = pieces.T
            at = starts[doc] + start
            for first in range(0, len(pieces), 1024):
                part = slice(first, first + 1024)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(doc[part])), pa.array(start[part]), pa.array(length[part]),
                     pa.array([ids[a:a + n].astype("<u4").tobytes() for a, n in zip(at[part], length[part])], pa.binary()),
                     pa.array(np.diff(starts)[doc[part]]), pa.array(own[part] + sequence), pa.array(offset[part])], names=schema.names)
            sequence += int(own[-1]) + 1

    return ordered.select("id", "ids").mapInArrow(rows, schema)


def stored_ids(column: pa.Array, width: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a column of ids of the given width, and where each row starts."""
    data, starts = text_bytes(column)
    return data.view(width), starts // np.dtype(width).itemsize


def parts(column: pa.Array, width: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A column's rows (from, to), ids and starts, about a megabyte at a time."""
    ids, starts = stored_ids(column, width)
    for first, end in chunks(4 * starts):
        yield first, end, ids[starts[first]:starts[end]], starts[first:end + 1] - starts[first]


def count_terms(encoded: DataFrame, width: str) -> Statistics:
    """Statistics of all documents."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = tokens = 0
        holders = np.zeros(0, np.int64)
        for batch in batches:
            for first, end, ids, starts in parts(batch.column(0), width):
                more = np.bincount(distinct_terms(ids, starts)[1], minlength=len(holders))
                more[:len(holders)] += holders
                holders, documents, tokens = more, documents + end - first, tokens + len(ids)
        at = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, [-2, -1])), pa.array(np.append(holders[at], [documents, tokens]))], names=["term", "n"])

    found = encoded.select("ids").mapInArrow(counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, n = found.column("term").to_numpy(), found.column("n").to_numpy()
    totals = np.zeros(max(0, terms.max(initial=-1) + 1) + 2, np.int64)
    totals[terms] = n  # the last two are documents and tokens
    return Statistics(int(totals[-2]), int(totals[-1]), totals[:-2])


def order_keys(leaf: np.ndarray, along: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Numbers that sort documents by leaf, then by place along it; equal documents are spread by a hash of their row."""
    bits = along.astype(np.float32).view(np.uint32)
    place = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.int64)
    spread = (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)
    return (leaf << 50) | (place << 18) | spread


def in_similar_order(encoded: DataFrame, width: str, statistics: Statistics, shards: float) -> DataFrame:
    """Documents sorted so that those that share weighty terms are close, over all partitions.

    A bounded sample teaches both the order and where to cut it into
    partitions, so each document's ids are sent once and not stored again.
    """
    depth = min(_MOST_CUTS, max(0, int(np.ceil(np.log2(max(1.0, shards))))))
    spark = encoded.sparkSession
    directions = np.random.default_rng(0).standard_normal((len(statistics.holders), _DIMENSIONS), np.float32)
    shared = spark.sparkContext.broadcast((statistics, directions))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, ids, starts in parts(batch.column(1), width):
                found = [v.tobytes() for v in document_vectors(ids, starts, *shared.value)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(found, pa.binary())], names=["row", "vector"])

    one_in = max(1, statistics.documents // (_SAMPLED << depth))
    sample = encoded.where(F.pmod(F.xxhash64("row"), F.lit(one_in)) == 0).select("row", "ids").mapInArrow(vectors, "row long, vector binary").toArrow()
    sampled = np.frombuffer(b"".join(sample.column("vector").to_pylist()), np.float32).reshape(-1, _DIMENSIONS)
    order = SimilarOrder.learn(sampled, depth)
    keys = np.sort(order_keys(*order.find(sampled), sample.column("row").to_numpy()))
    partitions = max(1, min(int(shards / 4), len(keys)))  # their size stays the same as the corpus grows
    tree = spark.sparkContext.broadcast((order, keys[np.arange(1, partitions) * len(keys) // partitions]))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, cuts = tree.value
        for batch in batches:
            for first, end, ids, starts in parts(batch.column(2), width):
                own = batch.slice(first, end - first)
                key = order_keys(*order.find(document_vectors(ids, starts, *shared.value)), own.column(1).to_numpy())
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(2), pa.array(key), pa.array(np.searchsorted(cuts, key, "right").astype(np.int32))],
                                                 names=["id", "ids", "key", "part"])

    schema = T.StructType([encoded.schema["id"], encoded.schema["ids"], T.StructField("key", T.LongType()), T.StructField("part", T.IntegerType())])
    placed = encoded.select("id", "row", "ids").mapInArrow(places, schema)
    return placed.repartitionById(partitions, "part").sortWithinPartitions("key")


def shards(batches: Iterator[pa.RecordBatch], most_docs: int, most_tokens: int, width: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, token ids and starts of a task's documents, a bounded number at a time."""
    keys, parts, lengths = [], [], []

    def closed() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        return pa.concat_arrays(keys), np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(lengths))))

    for batch in batches:
        for first in range(0, batch.num_rows, 128):
            own = batch.slice(first, 128)
            ids, starts = stored_ids(own.column(1), width)
            keys.append(own.column(0)), parts.append(ids), lengths.append(np.diff(starts))
            if sum(map(len, keys)) >= most_docs or sum(map(len, parts)) >= most_tokens:
                yield closed()
                keys, parts, lengths = [], [], []
    if keys:
        yield closed()
