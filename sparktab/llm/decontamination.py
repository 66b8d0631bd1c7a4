"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are cut into passages, whose TF-IDF vectors take their word
weights from all documents.  A randomised SVD of each block of passages, every
block in a task of its own, gives a latent space in which only what documents
share with the benchmark's wording is left.  Document passages with a high
cosine to an item's there are checked word by word: how much of the item, and
of its answer where one is given, stands there in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.llm.arrays import Words, chunks, split_words, text_bytes
from sparktab.llm.storage import fresh_name, keys_to_drop

BLOCK_WORDS = 32  # documents are searched by passages of two neighbouring blocks
_SPACE_PASSAGES = 256  # benchmark passages that share a latent space


def word_keys(words: Words) -> np.ndarray:
    """A 64-bit key of each word, from its first and last eight bytes and its length."""
    head = words.eight_bytes(words.firsts)
    tail = words.eight_bytes(np.maximum(words.firsts + words.lengths - 8, words.firsts))
    mixed = (head * np.uint64(0x9E3779B97F4A7C15) ^ tail) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x165667B19E3779F9) + words.lengths.astype(np.uint64)


@dataclass(frozen=True)
class Vocabulary:
    """The benchmark's words, numbered in the order of their keys."""

    keys: np.ndarray
    likely: np.ndarray  # for the first 20 bits of a key: whether some word has them

    @staticmethod
    def of(keys: np.ndarray) -> Vocabulary:
        likely = np.zeros(1 << 20, bool)
        likely[(keys >> np.uint64(44)).astype(np.int64)] = True
        return Vocabulary(keys, likely)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the keys that are known, and the numbers of their words."""
        at = np.flatnonzero(self.likely[(keys >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        known = self.keys[place] == keys[at]
        return at[known], place[known]


@dataclass(frozen=True)
class Items:
    """Benchmark items as word numbers, cut into passages that an even number of blocks always covers."""

    passages: list[np.ndarray]
    item: np.ndarray  # the item of each passage
    lengths: np.ndarray  # words of each item
    answers: list[np.ndarray]  # of each item; empty where none is given


@dataclass(frozen=True)
class LatentSpace:
    """Some passages, and their words' weighted directions."""

    passages: np.ndarray
    row: np.ndarray  # for each word of the vocabulary its row in ``table``, or -1
    table: np.ndarray
    targets: np.ndarray  # the passages' own directions, one column each


def read_items(texts: list[str], answers: list[str | None]) -> tuple[Vocabulary, Items]:
    data, starts = text_bytes(pa.array(texts + [a or "" for a in answers], pa.string()))
    words = split_words(data, starts)
    keys, numbers = np.unique(word_keys(words), return_inverse=True)
    rows = [numbers[a:b] for a, b in zip(words.rows[:-1], words.rows[1:])]
    size = 2 * BLOCK_WORDS
    passages = [(i, row[at:at + size]) for i, row in enumerate(rows[:len(texts)]) for at in range(0, len(row), size)]
    return Vocabulary.of(keys), Items([p for _, p in passages], np.array([i for i, _ in passages], np.int64),
                                      np.array([len(r) for r in rows[:len(texts)]]), rows[len(texts):])


class Blocks:
    """The known words of a chunk of texts, and the blocks that each text is cut into."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> None:
        words = split_words(data, starts)
        self.words, self.numbers = vocabulary.find(word_keys(words))
        per_row = -(-np.diff(words.rows) // BLOCK_WORDS)
        self.row = np.repeat(np.arange(len(per_row)), per_row)
        self.first = np.concatenate(([0], np.cumsum(per_row)))
        self.starts = words.rows[self.row] + (np.arange(len(self.row)) - self.first[self.row]) * BLOCK_WORDS
        self.ends = np.minimum(self.starts + BLOCK_WORDS, words.rows[self.row + 1])
        self.block = np.searchsorted(self.starts, self.words, "right") - 1  # of each known word

    def spans(self, block: int, length: int) -> Iterator[list[int]]:
        """Known words of spans twice as long as ``length``, from the block before a passage to the one after it.

        Neighbouring spans overlap by half, so anything of that length lies whole in one of them.
        """
        first, end = self.first[self.row[block]], self.first[self.row[block] + 1]
        start, stop = self.starts[max(first, block - 1)], self.starts[min(end, block + 3) - 1] + BLOCK_WORDS
        at = np.arange(start, max(start + 1, stop - length), length)
        for a, b in np.searchsorted(self.words, np.stack([at, np.minimum(at + 2 * length, self.ends[end - 1])], axis=1)).tolist():
            yield self.numbers[a:b].tolist()


def common_length(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence, given where each word stands in the other sequence as bits."""
    whole = rest = (1 << size) - 1
    for word in words:
        if here := masks.get(word, 0) & rest:
            rest = (rest + here | rest - here) & whole
    return size - rest.bit_count()


def places(words: np.ndarray) -> dict[int, int]:
    masks: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def projected(rows: np.ndarray, words: np.ndarray, count: int, table: np.ndarray) -> np.ndarray:
    """Sum of the table's rows over each passage's words; ``rows`` are in order."""
    sums = np.zeros((count, table.shape[1]), table.dtype)
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(place.max(initial=-1) + 2))
    for a, b in zip(cuts[:-1], cuts[1:]):  # the first word of every passage, then the second, and so on
        sums[rows[order[a:b]]] += table[words[order[a:b]]]
    return sums


def normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def randomised_svd(matrix: np.ndarray, rank: int, oversampled: int = 16) -> np.ndarray:
    """The leading right singular vectors, as columns: the range of the transpose is found from a random sketch."""
    sketch = np.random.default_rng(0).standard_normal((matrix.shape[0], min(matrix.shape[0], rank + oversampled)))
    basis = np.linalg.qr(matrix.T @ sketch)[0]
    basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False)[2][:rank].T


def latent_spaces(spark: SparkSession, items: Items, weights: np.ndarray, rank: int) -> list[LatentSpace]:
    """A latent space for every ``_SPACE_PASSAGES`` passages, each factorised in a task of its own."""
    schema = "space long, passage long, words array<long>"
    passages = spark.createDataFrame([(i // _SPACE_PASSAGES, i, p.tolist()) for i, p in enumerate(items.passages)], schema)

    def factorise(table: pa.Table) -> pa.Table:
        lists = table.column("words").combine_chunks()
        words, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        matrix = np.zeros((len(lists), len(words)))
        np.add.at(matrix, (np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), at), 1)
        matrix *= weights[words]
        directions = (randomised_svd(matrix, rank) * weights[words][:, None]).astype(np.float32)
        return pa.table({"passages": [table.column("passage").to_numpy()], "words": [words], "table": [directions.tobytes()]})

    spaces = []
    for r in passages.groupBy("space").applyInArrow(factorise, "passages array<long>, words array<long>, table binary").toArrow().to_pylist():
        row = np.full(len(weights), -1)
        row[r["words"]] = np.arange(len(r["words"]))
        row[weights == 0] = -1
        table = np.frombuffer(r["table"], np.float32).reshape(len(r["words"]), -1)
        own = [row[items.passages[i]] for i in r["passages"]]
        own = [x[x >= 0] for x in own]
        targets = projected(np.repeat(np.arange(len(own)), list(map(len, own))), np.concatenate(own), len(own), table)
        spaces.append(LatentSpace(np.array(r["passages"]), row, table, normalised(targets).T.copy()))
    return spaces


def near_passages(blocks: Blocks, space: LatentSpace, least_cosine: float) -> Iterator[tuple[int, int]]:
    """(block, benchmark passage) where the passage that starts with the block is close to the benchmark's."""
    known = space.row[blocks.numbers]
    block, known = blocks.block[known >= 0], known[known >= 0]
    for first in range(0, len(blocks.row), 4096):
        end = min(first + 4097, len(blocks.row))  # one more, for the last passage
        a, b = np.searchsorted(block, (first, end))
        latent = projected(block[a:b] - first, known[a:b], end - first, space.table)
        joined = blocks.row[first + 1:end] == blocks.row[first:end - 1]
        latent[:-1] += latent[1:] * joined[:, None]
        near = normalised(latent[:4096]) @ space.targets
        close = np.flatnonzero(near.max(axis=1) >= least_cosine)
        at, passage = np.nonzero(near[close] >= least_cosine)
        yield from zip((close[at] + first).tolist(), space.passages[passage].tolist())


def _word_weights(texts: DataFrame, vocabulary: Vocabulary, items: Items, most_common: float) -> np.ndarray:
    """Inverse passage frequency of each benchmark word over all documents.

    Words common in documents and in the benchmark alike get weight zero; a
    word common only because many documents hold the same item keeps its own.
    """
    size = len(vocabulary.keys)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, np.int64)
        for batch in batches:
            data, starts = text_bytes(batch.column(0))
            for first, end in chunks(starts):
                own = Blocks(data[starts[first]:starts[end]], starts[first:end + 1] - starts[first], vocabulary)
                pairs = np.sort(own.block * size + own.numbers)
                found[:-1] += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % size, minlength=size)
                found[-1] += len(own.row)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["word", "n"])

    found = texts.select("text").mapInArrow(counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(size + 1)
    n[found.column("word").to_numpy()] = found.column("n").to_numpy()
    held = np.bincount(np.concatenate([np.unique(p) for p in items.passages]), minlength=size)
    common = (n[:-1] > most_common * n[-1]) & (held > max(3, most_common * len(items.passages)))
    return np.where(common, 0, np.log((n[-1] + 1) / (n[:-1] + 1)) + 0.1)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", answer_col: str | None = None, least_share: float = 0.7, least_answer: float = 0.5,
               least_cosine: float = 0.7, rank: int = _SPACE_PASSAGES, most_common: float = 0.01, round_bytes: int = 1_000_000) -> DataFrame:
    """(id, item_id, share, answer_share) for every document that holds a benchmark item.

    ``share`` is the part of the item's words that stand in a document in the
    item's order (an item of more than 64 words is looked for in parts), and
    ``answer_share`` the same for its answer in ``answer_col``.  An item
    without an answer has a null there, and ``share`` alone decides.  A-Z are
    compared without case.  Documents are read twice for each ``round_bytes``
    of benchmark text, which bounds what is broadcast.  Null or wordless texts and items match nothing; repeated rows
    are reported once, and rows without an id together.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    asked = (benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"), answer.alias("answer"))
             .where(F.col("text").rlike("[0-9A-Za-z\\u0080-\\uFFFF]")).distinct())
    rounds = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / round_bytes)
    item_type = T.StructField("item_id", benchmark.schema[item_col].dataType)
    found = docs.sparkSession.createDataFrame([], T.StructType([T.StructField("id", docs.schema[id_col].dataType), item_type,
                                                                *T.StructType.fromDDL("share double, answer_share double").fields]))
    for part in range(rounds):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == part).collect()
        if rows:
            names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], T.StructType([T.StructField("item", T.LongType()), item_type]))
            found = found.union(_search(texts, rows, rank, most_common, least_cosine).join(F.broadcast(names), "item")
                                .select("id", "item_id", "share", "answer_share"))
    return found.where((F.col("share") >= least_share) & (F.col("answer_share").isNull() | (F.col("answer_share") >= least_answer))).distinct()


def _search(texts: DataFrame, rows: list, rank: int, most_common: float, least_cosine: float) -> DataFrame:
    """(id, item, share, answer_share) of the items that come close to some passage."""
    vocabulary, items = read_items([r["text"] for r in rows], [r["answer"] for r in rows])
    weights = _word_weights(texts, vocabulary, items, most_common)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, items, latent_spaces(texts.sparkSession, items, weights, rank)))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, items, spaces = shared.value
        masks: dict[int, dict[int, int]] = {}
        answers: dict[int, dict[int, int]] = {}
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for first, end in chunks(starts):
                blocks, out = Blocks(data[starts[first]:starts[end]], starts[first:end + 1] - starts[first], vocabulary), []
                for block, k in (pair for space in spaces for pair in near_passages(blocks, space, least_cosine)):
                    item, size = int(items.item[k]), len(items.passages[k])
                    if k not in masks:
                        masks[k], answers[item] = places(items.passages[k]), places(items.answers[item])
                    answer = len(items.answers[item])
                    out.append((first + int(blocks.row[block]), item, k, max(common_length(masks[k], size, s) for s in blocks.spans(block, size)),
                                int(items.lengths[item]),
                                max(common_length(answers[item], answer, s) for s in blocks.spans(block, answer)) / answer if answer else None))
                if out:
                    at, *columns, shares = zip(*out)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *map(pa.array, columns), pa.array(shares, pa.float64())],
                                                     names=["id", "item", "passage", "common", "item_words", "answer_share"])

    schema = T.StructType([texts.schema["id"], *T.StructType.fromDDL("item long, passage long, common long, item_words long, answer_share double").fields])
    return (texts.mapInArrow(matches, schema).groupBy("id", "item", "passage", "item_words")
            .agg(F.max("common").alias("common"), F.max("answer_share").alias("answer_share"))
            .groupBy("id", "item", "item_words").agg(F.sum("common").alias("common"), F.max("answer_share").alias("answer_share"))
            .select("id", "item", (F.col("common") / F.col("item_words")).alias("share"), "answer_share"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; ``settings`` are those of ``find_leaks``.

    Texts are told apart by their SHA-256, so null and repeated ids don't matter.
    """
    digest = F.sha2(F.col(text_col).cast("binary"), 256)
    texts = docs.select(digest.alias("text_digest"), F.col(text_col).alias("text"))
    name = fresh_name(docs, "text_digest")
    leaks = keys_to_drop(find_leaks(texts, benchmark, id_col="text_digest", **settings).select(F.col("id").alias(name)).distinct(), "leaks")
    return docs.withColumn(name, digest).join(leaks, name, "left_anti").drop(name)
