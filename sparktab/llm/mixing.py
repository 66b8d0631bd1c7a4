"""Mixing sources to target weights: how often each document is taken, and in which output shard.

Every source gets a target of words by its weight, at most ``most_repeats``
times what it has; what it can't take is shared out again among the others.
A source's documents are dealt at random into blocks of about equal size.  A
tree of splits then shares the sources' blocks out among the output shards: at
each node the left half of the shards draws its blocks from all that are left,
as from an urn (a multivariate hypergeometric draw), so the quotas are exact and
every shard is a fair sample of the mix.  Each shard takes its quota from the
sources' permuted blocks, no block twice, and is shuffled on its own.

Targets are met to the word: the last block of a source is taken in part, and
the last document in it is cut.  The same table and seed give the same mix.

Defined results for unusual input:

* a null or empty text has no words and is never drawn;
* a null source is a source of its own, the last one;
* rows that share an id are documents of their own (see ``write_shards``);
* an empty table gives an empty mix;
* other columns take no part, whatever their names.

Figures of each source (its words and target) pass through the driver, so its
memory grows with the number of sources, never with that of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.llm.arrays import text_bytes
from sparktab.llm.storage import materialise
from sparktab.operators.joins import broadcast_if_small

BLOCK_WORDS = 20_000
SHARD_WORDS = 100_000_000
_MOST_BLOCKS = 1 << 22  # of all sources together: blocks grow with a corpus beyond that
_TASKS = 256  # subtrees of the splitting tree that are worked out in tasks
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"


def word_counts(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """(id, source, size): the number of words, separated by ASCII white space, of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(2))
            inside = ~_IS_SPACE[data]
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            fresh = starts[:-1][starts[:-1] < len(data)]
            first[fresh] = inside[fresh]  # a word never goes on into the next row
            sizes = np.diff(np.concatenate(([0], np.cumsum(first)))[starts])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64())], names=["id", "source", "size"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("source", docs.schema[source_col].dataType),
                           T.StructField("size", T.LongType())])
    return docs.select(id_col, source_col, text_col).mapInArrow(count, schema)


def share_out(total: float, weights: Sequence[float], most: Sequence[float]) -> list[float]:
    """Share ``total`` by weight; nobody gets more than their ``most``, the rest is shared again among the others."""
    shares, open_ = [0.0] * len(weights), [i for i, m in enumerate(most) if m > 0 and weights[i] > 0]
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if total * weights[i] >= most[i] * weight]
        for i in full or open_:
            shares[i] = float(most[i]) if full else total * weights[i] / weight
        if not full:
            break
        total -= sum(most[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return shares


@dataclass(frozen=True)
class Split:
    """A node of the splitting tree: some shards, and the blocks that they share, from ``starts`` on in each source."""

    shard: int
    shards: int
    starts: np.ndarray
    quotas: np.ndarray

    def halves(self, seed: int) -> tuple[Split, Split]:
        left, blocks = self.shards // 2, int(self.quotas.sum())
        draw = np.random.default_rng([seed, self.shard, self.shards]).multivariate_hypergeometric(
            self.quotas, blocks * left // self.shards, method="marginals")
        return (Split(self.shard, left, self.starts, draw),
                Split(self.shard + left, self.shards - left, self.starts + draw, self.quotas - draw))


def split_quotas(root: Split, seed: int, most: int | None = None) -> list[Split]:
    """Split until every node has one shard, or until there are ``most`` nodes."""
    nodes = [root]
    while any(n.shards > 1 for n in nodes) and (most is None or len(nodes) < most):
        nodes = [part for n in nodes for part in (n.halves(seed) if n.shards > 1 else (n,))]
    return nodes


def _shards_of_blocks(docs: DataFrame, quotas: list[int], shards: int, seed: int) -> DataFrame:
    """(source, place, shard): the shard that takes the block at each place of a source's permuted blocks."""
    nodes = split_quotas(Split(0, shards, np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)), seed, _TASKS)
    rows = docs.sparkSession.createDataFrame([(n.shard, n.shards, n.starts.tolist(), n.quotas.tolist()) for n in nodes],
                                             "shard long, shards long, starts array<long>, quotas array<long>")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for leaf in split_quotas(Split(row.shard, row.shards, np.array(row.starts), np.array(row.quotas)), seed):
                    own = np.flatnonzero(leaf.quotas)
                    yield pd.DataFrame({"source": own, "first": leaf.starts[own], "n": leaf.quotas[own], "shard": leaf.shard})

    found = rows.mapInPandas(split, "source long, first long, n long, shard long")
    return found.select("source", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("place"), "shard")


def mix(docs: DataFrame, weights: Sequence[float], share: float, most_repeats: float = 2.0, id_col: str = "doc_id",
        source_col: str = "source", text_col: str = "text", seed: int = 42, block_words: int = BLOCK_WORDS,
        shard_words: int = SHARD_WORDS) -> DataFrame:
    """Draw a mix of ``share`` times the words of all documents.

    Sources in ascending order, null last, take the weights in turn.  Gives one
    row per document: (id, source, size, source_size, target, draws), where
    ``target`` is its source's and ``draws`` holds a (shard, words) for each time
    that it is taken.
    """
    spark = docs.sparkSession
    sizes = materialise(word_counts(docs, id_col, source_col, text_col), "word-counts")
    totals = sorted(sizes.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    words = [r[1] for r in totals]
    own_weights = [weights[i % len(weights)] for i in range(len(totals))]
    targets = share_out(share * sum(words), own_weights, [most_repeats * w for w in words])

    block_words = max(block_words, sum(words) // _MOST_BLOCKS)
    blocks = [max(1, -(-w // block_words)) for w in words]
    copies = [int(t // w) if w else 0 for t, w in zip(targets, words)]
    rest = [round(t - c * w) for t, c, w in zip(targets, copies, words)]
    fields = [T.StructField(n, T.LongType()) for n in ("number", "source_size", "blocks", "copies", "rest")]
    schema = T.StructType([sizes.schema["source"], *fields, T.StructField("target", T.DoubleType())])
    sources = spark.createDataFrame([(r[0], i, *x) for i, (r, x) in enumerate(zip(totals, zip(words, blocks, copies, rest, targets)))], schema)
    sources = broadcast_if_small(sources.withColumnRenamed("source", "_source"), len(totals))
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("order", F.xxhash64("id", F.lit(seed))).withColumn("block", F.pmod("order", "blocks"))

    held = rows.groupBy("number", "block").agg(F.sum("size").alias("words"), F.first("copies").alias("copies"), F.first("rest").alias("rest"))
    permuted = Window.partitionBy("number").orderBy(F.xxhash64("block", F.lit(seed)), "block")
    before = F.coalesce(F.sum("words").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held = held.where("words > 0").withColumns({"place": F.row_number().over(permuted) - 1, "left": F.col("rest") - before,
                                                "n": F.count(F.lit(1)).over(Window.partitionBy("number"))})
    held = materialise(held.withColumn("times", F.col("copies") + (F.col("left") > 0).cast("long")), "blocks")
    quotas = {r[0]: r[1] for r in held.groupBy("number").agg(F.sum("times")).collect()}
    shards = max(1, min(math.ceil(sum(targets) / shard_words), sum(quotas.values())))
    dealt = _shards_of_blocks(docs, [quotas.get(i, 0) for i in range(len(totals))], shards, seed).withColumnRenamed("source", "number")

    drawn = held.where("times > 0").withColumn("time", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    drawn = drawn.withColumn("place", F.col("place") + F.col("time") * F.col("n")).join(dealt, ["number", "place"])
    in_part = (F.col("time") == F.col("copies")) & (F.col("left") < F.col("words"))  # the last block that a source gives
    drawn = materialise(drawn.groupBy("number", "block").agg(
        F.array_sort(F.collect_list(F.when(~in_part, F.struct("time", "shard"))))["shard"].alias("shards"),
        F.max(F.when(in_part, F.struct("shard", "left"))).alias("part")), "drawn-blocks")
    drawn = rows.join(broadcast_if_small(drawn), ["number", "block"], "left")

    def draws(*more: Column) -> Column:
        whole = F.transform(F.coalesce("shards", F.array().cast("array<long>")), lambda s: F.struct(s.alias("shard"), F.col("size").alias("words")))
        return F.filter(F.concat(whole, *more), lambda d: d["words"] > 0).alias("draws")

    columns = ["id", "source", "size", "source_size", "target"]
    used = F.sum("size").over(Window.partitionBy("number", "block").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    cut = F.struct(F.col("part.shard").alias("shard"), F.greatest(F.lit(0), F.least("size", F.col("part.left") - F.col("used"))).alias("words"))
    return drawn.where("part IS NULL").select(*columns, draws()).unionByName(
        drawn.where("part IS NOT NULL").withColumn("used", used).select(*columns, draws(F.array(cut))))


def write_shards(docs: DataFrame, mixed: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> None:
    """Write the drawn texts as Parquet, one folder ``shard=...`` per output shard, each in an order of its own.

    Rows that share an id are all drawn like one of them.
    """
    once = mixed.where(F.size("draws") > 0).groupBy(F.col("id").alias("_id")).agg(F.max(F.struct("draws", "size")).alias("_own"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    drawn = texts.join(once, F.col("id") == F.col("_id")).select("id", "text", "_own.size", F.posexplode("_own.draws").alias("time", "draw"))
    first_words = F.call_function("regexp_extract", "text", F.concat(F.lit(f"^(?:{_WORD}){{"), F.col("draw.words"), F.lit("}+")), F.lit(0))
    text = F.when(F.col("draw.words") < F.col("size"), first_words).otherwise(F.col("text"))
    order = F.xxhash64("id", "time", F.lit(seed))
    (drawn.select("id", text.alias("text"), F.col("draw.shard").alias("shard"), order.alias("order")).repartition("shard")
     .sortWithinPartitions("shard", "order").drop("order").write.partitionBy("shard").parquet(path))
