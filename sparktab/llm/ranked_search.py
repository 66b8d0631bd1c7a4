"""Exact ranked word search: the best documents for every query of a set, by a BM25 score in whole numbers.

Words are runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased.  One pass over the texts writes a narrow table with the query
words of each document.  Tasks read it in shards of bounded size and build an
inverted index over each.  A posting list is cut into blocks of similar
documents, and each block's summary holds the largest contribution that any of
its documents has for each word.  The summed summary is a bound on every score
in the block, so a block is skipped exactly when its bound is below the k-th
best score known; all documents of the other blocks are scored in full.

Only lists that a good enough document must appear in are visited: words whose
largest contributions together stay below the k-th best score cannot carry a
document alone.  That score is known well before the search, because documents
with a query's rarest words are scored first.

Defined results for unusual input:

* a null text has no words; documents and queries without words give no rows;
* rows that share a query id are one query with the words of all of them;
* rows that share a document id are documents of their own;
* documents of equal score are ordered by id, and only scores above 0 count;
* other columns of either table are ignored, whatever their names.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.llm.arrays import Words, chunks, split_words, text_bytes
from sparktab.llm.decontamination import Vocabulary
from sparktab.llm.storage import materialise

BLOCK_DOCUMENTS = 16  # about so many postings share a summary
SHARD_POSTINGS = 2_000_000  # a task indexes so many (document, word) pairs at once
QUERY_WORDS = 2_000_000  # queries with more words together are searched in several passes
_PROBED = 500  # a query's rarest words are scored first, until they have so many documents
_LONG_WORD = 64


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ (keys >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)


def term_keys(words: Words) -> np.ndarray:
    """A 64-bit key of each word, made from all its bytes."""
    keys = _mixed(words.eight_bytes(words.firsts))
    rest = np.flatnonzero(words.lengths > 8)
    for at in range(8, _LONG_WORD, 8):
        rest = rest[words.lengths[rest] > at]
        if not len(rest):
            return keys
        part = replace(words, firsts=words.firsts[rest] + at, lengths=words.lengths[rest] - at)
        keys[rest] = _mixed(keys[rest] + part.eight_bytes(part.firsts))
    for i in rest[words.lengths[rest] > _LONG_WORD]:
        keys[i] = xxhash.xxh64_intdigest(words.text[words.firsts[i]:words.firsts[i] + words.lengths[i]].tobytes())
    return keys


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _query_words(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(query, keys): the distinct words of every query."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(*text_bytes(batch.column(1)))
            found = term_keys(words).view(np.int64)
            own = [np.unique(found[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int64()))], names=["query", "keys"])

    schema = T.StructType([T.StructField("query", queries.schema[id_col].dataType), T.StructField("keys", T.ArrayType(T.LongType()))])
    found = queries.select(id_col, text_col).mapInArrow(keys, schema)
    return found.groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("keys"))).alias("keys"))


def _postings(docs: DataFrame, id_col: str, text_col: str, vocabulary: Vocabulary) -> DataFrame:
    """(id, n, terms, counts): each document's number of words, and how often it holds which query words."""
    size = len(vocabulary.keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for first, end in chunks(starts):
                words = split_words(data[starts[first]:starts[end]], starts[first:end + 1] - starts[first])
                at, term = vocabulary.find(term_keys(words))
                row = np.searchsorted(words.rows, at, "right") - 1
                pairs, counts = np.unique(row * size + term, return_counts=True)
                rows = pa.array(np.searchsorted(pairs, np.arange(end - first + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:end], pa.array(np.diff(words.rows)),
                    pa.ListArray.from_arrays(rows, pa.array(pairs % size, pa.int32())),
                    pa.ListArray.from_arrays(rows, pa.array(counts, pa.int32()))], names=["id", "n", "terms", "counts"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType()))])
    return docs.select(id_col, text_col).mapInArrow(count, schema)


@dataclass(frozen=True)
class Collection:
    """What a score needs to know of all documents."""

    documents: int  # that have a word
    words: int
    holding: np.ndarray  # documents that hold each query word

    @staticmethod
    def of(postings: DataFrame, terms: int) -> Collection:
        total = postings.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        counts = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holding = np.zeros(terms, np.int64)
        holding[counts.column("term").to_numpy()] = counts.column("count").to_numpy()
        return Collection(total[0], total[1], holding)

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * held + 1))) for held in self.holding.tolist()], np.int64)

    def dampening(self, lengths: np.ndarray) -> np.ndarray:
        """How much documents of these lengths are held back: 100 at the mean length."""
        distinct, at = np.unique(lengths, return_inverse=True)
        return np.array([10 + 90 * n * self.documents // self.words for n in distinct.tolist()], np.int64)[at]


class Shard:
    """An inverted index over some documents; ``values`` are the words' contributions to a score."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int) -> None:
        self.rows, self.terms, self.values = rows, terms, values
        self.order = np.argsort(terms, kind="stable")
        self.lists = np.searchsorted(terms[self.order], np.arange(size + 1))
        self.document = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        self.largest = np.zeros(size, np.int64)
        held = np.flatnonzero(np.diff(self.lists))
        if len(held):
            self.largest[held] = np.maximum.reduceat(values[self.order], self.lists[held])
        directions = np.random.default_rng(0).standard_normal((size, 16)).astype(np.float32)
        sketch = np.zeros((len(rows) - 1, 16), np.float32)
        full = np.flatnonzero(np.diff(rows))
        for i in range(16 if len(full) else 0):
            sketch[full, i] = np.add.reduceat(values * directions[terms, i], rows[full])
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.column = np.full(size, -1)

    def posting_list(self, term: int) -> np.ndarray:
        return self.document[self.order[self.lists[term]:self.lists[term + 1]]]

    def blocks(self, documents: np.ndarray) -> np.ndarray:
        """The block of each document of a list: that of the most similar one of a few documents spread over it."""
        count = -(-len(documents) // BLOCK_DOCUMENTS)
        if count == 1:
            return np.zeros(len(documents), np.int64)
        centres = self.sketch[documents[np.arange(count) * len(documents) // count]]
        return np.concatenate([(self.sketch[documents[a:a + 4096]] @ centres.T).argmax(axis=1) for a in range(0, len(documents), 4096)])

    def summaries(self, documents: np.ndarray, blocks: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """For each block and each of ``terms`` the largest contribution in any of the block's documents."""
        self.column[terms] = np.arange(len(terms))
        lengths = self.rows[documents + 1] - self.rows[documents]
        at = _ranges(self.rows[documents], lengths)
        column = self.column[self.terms[at]]
        known = column >= 0
        found = np.zeros((int(blocks.max()) + 1) * len(terms), np.int64)
        np.maximum.at(found, (np.repeat(blocks, lengths) * len(terms) + column)[known], self.values[at[known]])
        self.column[terms] = -1
        return found.reshape(-1, len(terms))

    def scores(self, documents: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Full scores; each document holds at least one word."""
        self.column[terms] = 0
        lengths = self.rows[documents + 1] - self.rows[documents]
        at = _ranges(self.rows[documents], lengths)
        own = np.where(self.column[self.terms[at]] == 0, self.values[at], 0)
        self.column[terms] = -1
        return np.add.reduceat(own, np.cumsum(lengths) - lengths) if len(documents) else np.zeros(0, np.int64)

    def candidates(self, queries: list[np.ndarray], least: np.ndarray) -> dict[int, np.ndarray]:
        """Per query the documents of all blocks that may hold a score of ``least`` or more."""
        asking = defaultdict(list)
        for q, terms in enumerate(queries):
            order = np.argsort(self.largest[terms], kind="stable")
            needed = np.cumsum(self.largest[terms][order]) >= max(1, least[q])  # words before these can't reach it together
            for term in terms[order[needed]].tolist():
                asking[term].append(q)
        found = defaultdict(list)
        for term, own in asking.items():
            documents = self.posting_list(term)
            if not len(documents):
                continue
            blocks = self.blocks(documents)
            terms = np.unique(np.concatenate([queries[q] for q in own]))
            summaries = self.summaries(documents, blocks, terms)
            for q in own:
                bounds = summaries[:, np.searchsorted(terms, queries[q])].sum(axis=1)
                found[q].append(documents[(bounds >= max(1, least[q]))[blocks]])
        return {q: np.unique(np.concatenate(lists)) for q, lists in found.items()}


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return order[scores[order] > 0]


def _shards(batches: Iterator[pa.RecordBatch], collection: Collection, weights: np.ndarray) -> Iterator[tuple[pa.Array, Shard]]:
    """Indexes over the documents that hold a query word, with their ids."""
    for batch in batches:
        held = batch.filter(pc.greater(pc.list_value_length(batch.column("terms")), 0))
        if not held.num_rows:
            continue
        lists = held.column("terms")
        rows = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy()))).astype(np.int64)
        terms, counts = (held.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        damp = np.repeat(collection.dampening(held.column("n").to_numpy()), np.diff(rows))
        values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damp))
        for first, end in chunks(rows, SHARD_POSTINGS):
            a, b = rows[first], rows[end]
            yield held.column("id")[first:end], Shard(rows[first:end + 1] - a, terms[a:b], values[a:b], len(weights))


def _search(postings: DataFrame, queries: list[np.ndarray], collection: Collection, k: int) -> DataFrame:
    """(number, id, score): every query's k best documents, and some more."""
    weights = collection.weights()

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Good scores of every query, from documents that hold its rarest words."""
        best = np.zeros((len(queries), k), np.int64)
        rare = []
        for terms in queries:
            order = terms[np.argsort(collection.holding[terms], kind="stable")]
            rare.append(order[:int(np.searchsorted(np.cumsum(collection.holding[order]), _PROBED)) + 1])
        for _, shard in _shards(batches, collection, weights):
            for q, terms in enumerate(queries):
                documents = np.unique(np.concatenate([shard.posting_list(t) for t in rare[q].tolist()]))
                best[q] = -np.partition(-np.concatenate((best[q], shard.scores(documents, terms))), k - 1)[:k]
        number = np.repeat(np.arange(len(queries)), k)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(best.ravel())], names=["number", "score"]).filter(pa.array(best.ravel() > 0))

    found = postings.select("id", "n", "terms", "counts").mapInArrow(probe, "number long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"))))
    least = np.zeros(len(queries), np.int64)  # the k-th best score known
    for number, score in ranked.where(F.col("rank") == k).select("number", "score").toLocalIterator():
        least[number] = score

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shard in _shards(batches, collection, weights):
            order = pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="first").to_numpy()
            for q, documents in shard.candidates(queries, least).items():
                scores = shard.scores(documents, queries[q])
                good = np.flatnonzero(scores >= least[q])
                best = good[_best(scores[good], order[documents[good]], k)]
                if len(best):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), q)), ids.take(pa.array(documents[best])),
                                                      pa.array(scores[best])], names=["number", "id", "score"])

    schema = T.StructType([T.StructField("number", T.LongType()), postings.schema["id"], T.StructField("score", T.LongType())])
    return postings.select("id", "n", "terms", "counts").mapInArrow(search, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", query_words: int = QUERY_WORDS) -> DataFrame:
    """The ``k`` best documents of every query: (query, rank, id, score), ranks from 1.

    Queries are taken in passes of about ``query_words`` words; each pass reads
    the documents once, and only its own queries' words reach all tasks.
    """
    spark = docs.sparkSession
    asked = materialise(_query_words(queries, query_id_col, query_text_col), "query-words").where(F.size("keys") > 0)
    total = asked.agg(F.sum(F.size("keys"))).first()[0] or 0
    passes = -(-total // query_words)
    schema = T.StructType([T.StructField("query", queries.schema[query_id_col].dataType), T.StructField("rank", T.IntegerType()),
                           T.StructField("id", docs.schema[id_col].dataType), T.StructField("score", T.LongType())])
    found = spark.createDataFrame([], schema)
    for own in range(passes):
        mine = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == own).toArrow()
        if not mine.num_rows:
            continue
        lists = mine.column("keys").combine_chunks()
        keys, terms = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        postings = materialise(_postings(docs, id_col, text_col, Vocabulary.of(keys)), "postings")
        best = _search(postings, [np.sort(t) for t in np.split(terms, ends[:-1])], Collection.of(postings, len(keys)), k)
        names = spark.createDataFrame(pa.table({"number": pa.array(np.arange(mine.num_rows)), "query": mine.column("query")}))
        order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = found.unionByName(ranked.join(names, "number").select("query", "rank", "id", "score"))
    return found
